from collections import Counter
from itertools import cycle, islice

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from lexiloom.llm.jobs import sharding
from lexiloom.llm.sharding import assign_shards, build_shard_table, write_shards
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, documents, add_conflicting_columns


def build_reference_slot_table(num_shards, num_slots):
    """Build a Maglev lookup table by materializing each shard's preference list and assigning slots round-robin."""

    def iter_preferred_slots(shard):
        start, stride = (
            xxhash.xxh3_64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
        )
        return iter(
            [
                (start + i * (stride % (num_slots - 1) + 1)) % num_slots
                for i in range(num_slots)
            ]
        )

    shard_by_slot = {}
    preferences = [iter_preferred_slots(shard) for shard in range(num_shards)]
    for shard in islice(cycle(range(num_shards)), num_slots):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return shard_by_slot


def compute_reference_slot(doc_id, text, num_slots):
    """Compute the slot using Spark's multi-column xxhash64: a signed hash, chained across columns from seed 42."""
    digest = xxhash.xxh64_digest(
        text.encode(),
        xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42),
    )
    return int.from_bytes(digest, signed=True) % num_slots


def test_job_matches_reference_table_and_hash(spark, data_dir):
    shard_by_slot = build_reference_slot_table(8, 65_537)
    source_rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    slot_by_doc_id = {
        row["doc_id"]: compute_reference_slot(
            row["doc_id"], row["text"], len(shard_by_slot)
        )
        for row in source_rows
    }
    sharded_df = sharding(spark, data_dir, shards=8).select("doc_id", "slot", "shard")
    assert collect_sorted_rows(sharded_df) == sorted(
        (doc_id, slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc_id.items()
    )


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_shard_table(100)).values()) == {655, 656}
    assert Counter(build_shard_table({7: 1, 3: 3}, slots=1009)) == {7: 252, 3: 757}


def test_removing_shard_reassigns_few_other_slots():
    before = build_shard_table(50)
    after = build_shard_table({shard: 1 for shard in range(50) if shard != 20})
    assert sum(old != new for old, new in zip(before, after) if old != 20) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, None), (4, 1000), (12, 11), ({1: 0}, None), (10**6, None)]
)
def test_rejects_invalid_shard_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_shard_table(shards, slots)


def test_shard_files_contain_every_document_once(spark, data_dir, tmp_path):
    manifest = write_shards(
        sharding(spark, data_dir, shards=4), str(tmp_path / "shards")
    ).collect()
    source = pq.read_table(f"{data_dir}/documents.parquet")
    written = pq.read_table(tmp_path / "shards")
    assert (
        written.select(source.column_names).sort_by("doc_id").to_pylist()
        == source.sort_by("doc_id").to_pylist()
    )
    assert {row.shard: row.n_docs for row in manifest} == Counter(
        written["shard"].to_pylist()
    )
    assert all(0.8 < row.n_docs / (len(source) / 4) < 1.2 for row in manifest)


def test_duplicates_span_shards_without_shuffle_unless_keyed_by_text(spark):
    duplicates_df = spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    shard_table = build_shard_table(4, 101)
    sharded_df = assign_shards(duplicates_df, shard_table)
    assert len({row.shard for row in sharded_df.collect()}) == 4
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        len(
            {
                row.shard
                for row in assign_shards(duplicates_df, shard_table, "text").collect()
            }
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "x" * 10**6), (3, "twice"), (3, "twice")]
    shard_table = build_shard_table(5, 101)
    sharded_df = assign_shards(
        add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "slot shard other"),
        shard_table,
    )
    assert sorted(sharded_df.columns) == ["doc_id", "other", "shard", "slot", "text"]
    assignments = collect_sorted_rows(sharded_df.select("doc_id", "slot", "shard"))
    assert (
        len(assignments) == 5
        and assignments[3] == assignments[4]
        and all(shard_table[slot] == shard for _, slot, shard in assignments)
    )
    assert assign_shards(documents(spark, []), shard_table).collect() == []
