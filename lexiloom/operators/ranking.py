"""Top-k selection and row numbering that avoid shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.scratch import materialize

_SALTING_THRESHOLD = 100
_NUM_SALTS = 64


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Uses map-side aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*rows.columns)


def get_top_k(
    rows: DataFrame, k: int, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``. Ties in ``order`` are broken arbitrarily.

    Spark applies the limit in every partition before the shuffle, so a group's final task receives at most
    ``k`` rows from each. For a large ``k`` that can still be too many, so a salted top-k pass runs first.
    """
    if not per:
        rows = rows.orderBy(*order).limit(k)
    elif k > _SALTING_THRESHOLD:
        salted = rows.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        rows = _filter_by_rank(
            salted, k, F.row_number(), order, [*per, "_salt"]
        ).select(*rows.columns)
    return _filter_by_rank(rows, k, F.row_number(), order, per).withColumnRenamed(
        "_rank", "rank"
    )


def get_top_k_with_ties(
    rows: DataFrame,
    k: int,
    score: Column,
    per: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``score``, including all ties at the cutoff.

    Ties are unbounded, so instead of ranking a group in one task, each partition's top rows are materialized and
    compared with the group's k-th score. Set ``small_groups`` to skip this when group sizes have a known bound.
    """
    scored = rows.withColumn("_score", score).filter(F.col("_score").isNotNull())
    order = [F.desc("_score")]
    if small_groups:
        return _filter_by_rank(scored, k, F.rank(), order, per).select(*rows.columns)
    with_partition_id = scored.withColumn("_task", F.spark_partition_id())
    candidates = materialize(
        _filter_by_rank(with_partition_id, k, F.rank(), order, [*per, "_task"]).select(
            *scored.columns
        )
    )
    with_cutoff = with_group_aggregates(
        candidates, get_top_k(candidates, k, order, per), per, _cut=F.min("_score")
    )
    return with_cutoff.filter(F.col("_score") >= F.col("_cut")).select(*rows.columns)


def _filter_by_rank(
    rows: DataFrame,
    k: int,
    rank_expr: Column,
    order: Sequence[Column | str],
    per: Sequence[str],
) -> DataFrame:
    return rows.withColumn(
        "_rank", rank_expr.over(Window.partitionBy(*per).orderBy(*order))
    ).filter(F.col("_rank") <= k)


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole table. ``order`` must have no ties.

    Range partitioning splits the table evenly regardless of group size. A row's number is its position in its
    partition plus the group's row count in earlier partitions, so the window only sees one row per partition.
    The sorted rows are materialized because both consumers must see the same sampled partition boundaries.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*per, *order).withColumns(position_cols))
    partition_stats = sorted_rows.groupBy(*per, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*per).orderBy("_slice")
    ) - F.col("_rows")
    offsets = partition_stats.select(
        *per, "_slice", (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    joined = join_lookup(sorted_rows, offsets, [*per, "_slice"])
    return joined.select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(name))


def with_axis_order(
    rows: DataFrame, label: str, score: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``level``, the position of each row's label on a chart axis.

    Labels are numbered from 1 in ascending order of their aggregate ``score``, with ties broken by label.
    """
    rows = materialize(rows)
    scores = rows.groupBy(*per, label).agg(round_score(score).alias("_score"))
    levels = with_row_number(scores, "level", ["_score", label], per)
    return join_lookup(
        rows, levels.select(*per, label, F.col("level").cast("int")), [*per, label]
    )
