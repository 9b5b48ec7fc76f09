"""Approximate aggregates from mergeable sketches. Only a fixed-size sketch per group is shuffled, not raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.runtime.scratch import materialize
from lexiloom.runtime.session import configured

# 2**13 registers give HyperLogLog a standard error of about 1.2%.
_REGISTER_BITS = 13
# By default a task falls back to sort-based aggregation on disk after 128 groups. Each sketch takes at most 8 KB.
_SKETCHES_IN_MEMORY = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# A frequent-items sketch with m slots has an error of at most 3.5 / m of the total. Spark allows a million slots.
_ERROR_PER_SLOT = 3.5
_MAX_SLOTS = 1_000_000
_MERGE_TASKS = 256


def estimate_distinct_with_rollup(
    rows: DataFrame, group: str, label: str, columns: Mapping[int, str]
) -> DataFrame:
    """Compute exact ``occurrences`` and a ``distinct_estimate`` of the non-null hashes in each of ``columns``.

    Returns a row per ``group`` and ``label`` (the column's key), plus a rollup row per label with a null group.
    """
    summaries = [
        F.struct(
            F.lit(key).alias(label),
            F.count(name).alias("occurrences"),
            F.hll_sketch_agg(name, _REGISTER_BITS).alias("sketch"),
        )
        for key, name in columns.items()
    ]
    sketches = (
        rows.groupBy(group)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group, F.inline("summaries"))
    )
    with configured(rows.sparkSession, _SKETCHES_IN_MEMORY):
        sketches = materialize(sketches)
    grouped = sketches.filter(F.col("occurrences") > 0).groupingSets(
        [[group, label], [label]], group, label
    )
    return grouped.agg(
        F.sum("occurrences").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def estimate_cumulative_distinct(
    rows: DataFrame, value: str, period: str, per: Sequence[str]
) -> DataFrame:
    """Return ``occurrences`` and the estimated distinct counts ``in_period`` and ``to_date`` per calendar period."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )
    period_sketches = rows.groupBy(*per, period).agg(
        F.count("*").alias("occurrences"), sketch.alias("sketch")
    )
    running_window = Window.partitionBy(*per).orderBy(period)
    return period_sketches.select(
        *per,
        period,
        "occurrences",
        F.hll_sketch_estimate("sketch").alias("in_period"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "to_date"
        ),
    )


def find_heavy_hitters(
    rows: DataFrame, value: str, min_share: float, min_count: int
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of the rows, with ``n_estimate`` and the exact ``total``.

    There are no false negatives, and the estimation error is at most half of ``min_share`` times the total.
    """
    if not 2 * _ERROR_PER_SLOT / _MAX_SLOTS <= min_share <= 1:
        raise ValueError(
            f"min_share must be from {2 * _ERROR_PER_SLOT / _MAX_SLOTS} to 1, got {min_share}"
        )
    num_slots = F.lit(math.ceil(2 * _ERROR_PER_SLOT / min_share))
    num_candidates = F.lit(math.ceil(2 / min_share))
    # Merge sketches in two stages, so that no single task receives one from every partition.
    partial_sketches = (
        rows.withColumn("_merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("_merger")
        .agg(
            F.count("*").alias("total"),
            F.call_function("approx_top_k_accumulate", F.col(value), num_slots).alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), num_slots).alias(
            "sketch"
        ),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_candidates
    )
    estimates = merged.select(F.inline(top_items).alias(value, "n_estimate"), "total")
    threshold = F.greatest(F.floor(F.col("total") * min_share), F.lit(min_count))
    return estimates.filter(F.col("n_estimate") >= threshold)
