"""All texts generated in this module are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiloom.llm import exact_dedup as module
from lexiloom.llm import golomb
from lexiloom.llm.exact_dedup import (
    Exchange,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from lexiloom.llm.jobs import exact_dedup
from lexiloom.llm.jobs_sql import EXACT_COPY_GROUPS_SQL
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    generate_random_text,
    run_sql_on_table,
    add_conflicting_columns,
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.fixture
def suspects(monkeypatch):
    """Record how many duplicate candidates each run passes to verification."""
    candidate_counts = []
    original_verify = module._verify
    monkeypatch.setattr(
        module,
        "_verify",
        lambda rows, total: candidate_counts.append(rows.count())
        or original_verify(rows, total),
    )
    return candidate_counts


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 5)))
def test_golomb_coding_round_trips(numbers):
    assert golomb.decode(
        golomb.encode(np.array(sorted(numbers), np.int64))
    ).tolist() == sorted(numbers)


def test_golomb_encoded_size_is_close_to_entropy():
    numbers = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(numbers)) / len(numbers) < 12 + 1.6


def test_job_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    expected = brute_force_dedup(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    assert Counter(collect_sorted_rows(exact_dedup(spark, data_dir))) == expected
    assert (
        Counter(run_sql_on_table(EXACT_COPY_GROUPS_SQL, data_dir, "documents"))
        == expected
    )
    assert any(group_size > 1 for _, _, group_size, _, _ in expected)


@pytest.mark.parametrize(
    "exchange", [Exchange(), Exchange(spare_bits=0, sender_rows=7, owner_rows=9)]
)
def test_handles_edge_case_rows_and_fingerprint_collisions(
    spark, monkeypatch, exchange
):
    monkeypatch.setattr(module, "_HEAVY_GROUPS", 10)
    rng = random.Random(0)
    long_text = "Ab " * 2_000_000
    texts = [
        None,
        "",
        " ",
        "Tofu",
        "tOFU",
        "tofu ",
        "É",
        "é",
        "K",
        "K",
        "a\0",
        "a\0\0",
        long_text,
        long_text.upper(),
    ]
    texts += [
        long_text + "x",
        *["hot"] * 40,
        *(generate_random_text(rng, 3) for _ in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (-5, "twice"),
        (-5, "twice"),
        (-5, "other"),
        (None, "TOFU"),
        *[(None, "no id")] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "sender suspect serial kept keep_id row"
    )
    assert Counter(
        collect_sorted_rows(find_exact_duplicate_groups(docs_df, exchange))
    ) == brute_force_dedup(rows)


def test_shuffles_only_duplicates_and_hash_collisions(spark, suspects):
    id_col = F.col("id")
    text_col = F.when(id_col % 3 == 0, "hot").otherwise(
        F.when(id_col < 300, id_col % 150).otherwise(id_col).cast("string")
    )
    docs_df = spark.range(30_000, numPartitions=12).select(
        id_col.alias("doc_id"), text_col.alias("text")
    )
    group_sizes_df = (
        find_exact_duplicate_groups(docs_df)
        .filter("kept")
        .groupBy("group_size")
        .count()
    )
    assert collect_sorted_rows(group_sizes_df) == [(1, 19_800), (2, 100), (10_000, 1)]
    assert 10_200 <= suspects[0] < 10_200 + 50


def test_result_is_unchanged_when_partitioning_differs_between_scans(
    spark, monkeypatch, suspects
):
    original_exchange = module._exchange
    rows = [(doc_id, str(doc_id % 150)) for doc_id in range(200)]

    def repartition_and_exchange(texts_df, *args):
        original_exchange(
            texts_df.repartition(3).withColumn(
                "sender", F.spark_partition_id().cast("long")
            ),
            *args,
        )

    monkeypatch.setattr(module, "_exchange", repartition_and_exchange)
    assert Counter(
        collect_sorted_rows(
            find_exact_duplicate_groups(make_df(spark, DOCS_SCHEMA, rows))
        )
    ) == brute_force_dedup(rows)
    assert suspects[0] > 100


def test_drop_exact_duplicates_preserves_original_rows(spark):
    rows = [(1, "Tofu"), (2, "TOFU"), (2, "TOFU"), (3, ""), (4, None), (None, "alone")]
    deduped_df = drop_exact_duplicates(
        add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "kept row")
    )
    assert collect_sorted_rows(deduped_df) == [
        (*row, "theirs", "theirs") for row in [(None, "alone"), (2, "TOFU"), (4, None)]
    ]


def test_empty_table(spark):
    assert (
        find_exact_duplicate_groups(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )
