"""Assign documents to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Each
shard's slot count is within one of its target share, and few slots are reassigned when a shard is added or removed.
"""

import heapq
import math
from collections.abc import Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.columns import text_or_empty

SLOTS_PER_SHARD = 100
# The lookup table is broadcast, so cap its size at roughly 300 MB in memory.
MAX_SLOTS = 10_000_019
_MIN_SLOTS = 65_537

# Maps each hash slot to its shard id.
ShardTable = tuple[int, ...]


def build_shard_table(
    shards: int | Mapping[int, float], slots: int | None = None
) -> ShardTable:
    """Build the lookup table by weighted round-robin, with each shard claiming its next preferred free slot.

    ``shards`` is a shard count or a mapping from shard id to weight. Shards are scheduled in proportion to weight,
    with ties going to the lower id. ``slots`` must be prime, and must remain constant for assignments to stay stable
    when the set of shards changes.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    slots = slots or _next_prime(max(_MIN_SLOTS, SLOTS_PER_SHARD * len(weights)))
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be a shard, and every weight must be positive")
    if not len(weights) <= slots <= MAX_SLOTS or _next_prime(slots) != slots:
        raise ValueError(f"slots must be a prime from {len(weights)} to {MAX_SLOTS}")

    # A prime table size guarantees that any start and stride visit each slot exactly once.
    next_slot = {
        shard: xxhash.xxh3_64_intdigest(str(shard).encode(), seed=0) % slots
        for shard in weights
    }
    stride = {
        shard: xxhash.xxh3_64_intdigest(str(shard).encode(), seed=1) % (slots - 1) + 1
        for shard in weights
    }
    slot_to_shard: list[int | None] = [None] * slots
    shard_heap = sorted((0.5 / weight, shard, 0) for shard, weight in weights.items())
    for _ in range(slots):
        _, shard, n_claimed = shard_heap[0]
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
        heapq.heapreplace(
            shard_heap, ((n_claimed + 1.5) / weights[shard], shard, n_claimed + 1)
        )
    return tuple(slot_to_shard)


def assign_shards(
    docs: DataFrame, table: ShardTable, *key_cols: Column | str
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a hash and a broadcast join, without a shuffle.

    The shard key defaults to ``doc_id`` and ``text``, which avoids skew from a large source or duplicate group. Nulls
    and texts of any length are hashed like any other value, and duplicate rows are assigned to the same shard. Empty
    input returns an empty DataFrame. Existing ``slot`` and ``shard`` columns are replaced; all others are preserved.
    """
    slots = len(table)
    lookup = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": pa.array(table, pa.int32()),
        }
    )
    slot = F.pmod(F.xxhash64(*(key_cols or ["doc_id", "text"])), F.lit(slots)).cast(
        "int"
    )
    hashed_df = docs.withColumn("slot", slot).drop("shard")
    lookup_df = docs.sparkSession.createDataFrame(lookup)
    return hashed_df.join(F.broadcast(lookup_df), "slot", "left").select(
        hashed_df["*"], "shard"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and return its ``shard_manifest``.

    ``output_dir`` must not already exist. Spark splits a shard that is too large for one task into multiple files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return shard_manifest(
        sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
    )


def shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return the document count and total text size in bytes for each non-empty shard."""
    aggregations = F.count("*").alias("n_docs"), F.sum(
        F.octet_length(text_or_empty())
    ).alias("n_bytes")
    return sharded_df.groupBy("shard").agg(*aggregations)


def _next_prime(number: int) -> int:
    while number < 2 or any(
        number % factor == 0 for factor in range(2, math.isqrt(number) + 1)
    ):
        number += 1
    return number
