"""Joins and unions that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key onto ``rows``, which may be skewed. The join is null-safe.

    No join strategy is forced: Spark broadcasts ``lookup`` if it is small enough, and otherwise splits the
    skewed partitions of ``rows``. Spark skips that split when the join shares a shuffle with an aggregation
    on the same key, as in "sum by key, then join back". A null-safe join never shares that shuffle.

    The default is a left join even when every row has a match. In an inner join Spark may broadcast
    ``rows`` instead, which limits downstream parallelism to the few partitions of ``lookup``.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, source: DataFrame, per: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of ``source`` to ``rows``, grouped by ``per``, or global if ``per`` is empty.

    This replaces a window aggregate, which would shuffle an entire group into one partition.
    """
    if not per:
        return rows.withColumns(
            {
                name: source.agg(agg_expr).scalar()
                for name, agg_expr in aggregates.items()
            }
        )
    return join_lookup(rows, source.groupBy(*per).agg(*alias_columns(aggregates)), per)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def labels(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Build a single-column DataFrame of string literals, such as the groups that a report must always show."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(name)
    )


def union_tagged(tables: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union tables by column name, storing each table's key in the ``tag`` column. Missing columns are null."""
    tagged = [table.withColumn(tag, F.lit(name)) for name, table in tables.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
