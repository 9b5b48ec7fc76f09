"""Scale the shuffle partition count with data volume to keep per-task memory bounded."""

import math

from pyspark.sql import DataFrame, SparkSession

# Number of narrow rows that one task can sort or count in memory.
ROWS_PER_TASK = 1_000_000
# Add partitions for idle cores only if each holds at least this fraction of a full partition.
_LEAST_SHARE = 1 / 64


def compute_num_partitions(spark: SparkSession, amount: int, most: int) -> int:
    """Return a partition count for ``amount`` units of work, capped at ``most`` each and keeping the cores busy."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, int(amount / (most * _LEAST_SHARE))
    )
    return max(math.ceil(amount / most), useful_parallelism, 1)


def repartition_by_size(
    rows: DataFrame, amount: int, *partition_cols: str
) -> DataFrame:
    """Repartition by ``partition_cols``, sized for ``amount`` rows (the current count, or that after expansion)."""
    # Use at least two partitions: with one, Spark drops the partitioning keys and a later join would shuffle again.
    return rows.repartition(
        max(compute_num_partitions(rows.sparkSession, amount, ROWS_PER_TASK), 2),
        *partition_cols,
    )
