import pytest
from pyspark.sql import functions as F

from lexiloom.runtime.scratch import materialize_with_metrics


@pytest.mark.parametrize(
    ("rows", "groups", "extremes"), [(0, 0, [None, None]), (100, 7, [14, 15])]
)
def test_metrics_are_collected_during_materialization(
    spark, as_on_a_cluster, rows, groups, extremes
):
    counts_df = spark.range(rows).groupBy((F.col("id") % 7).alias("remainder")).count()
    materialized_df, metrics = materialize_with_metrics(
        counts_df, n=F.count("*"), extremes=F.array(F.min("count"), F.max("count"))
    )
    assert (materialized_df.count(), metrics.n, metrics.extremes) == (
        groups,
        groups,
        extremes,
    )
