"""Summary statistics and hypothesis tests for numeric columns."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import correlation_p_value, nan_to_null, pearson


def correlation_test(
    rows: DataFrame, x: str, y: str, per: Sequence[str] = (), confidence: float = 0.95
) -> DataFrame:
    """Run Pearson's correlation test on the ``n`` rows of each group that have both values.

    Returns ``r``, ``t``, ``df``, a two-sided ``p_value`` and the Fisher confidence interval ``ci_low`` to
    ``ci_high``. All are null if there are fewer than three rows or either column is constant. The interval
    requires four rows, and ``t`` is null for a perfect correlation.
    """
    summary = rows.groupBy(*per).agg(
        F.regr_count(y, x).alias("n"), pearson(F.col(x), F.col(y)).alias("r")
    )
    n, r = F.col("n"), F.col("r")
    dof = F.when(r.isNotNull(), n - 2)
    margin = F.when(n > 3, NormalDist().inv_cdf((1 + confidence) / 2) / F.sqrt(n - 3))
    return summary.withColumns(
        {
            "t": r * F.sqrt(F.try_divide(dof, (1 - r) * (1 + r))),
            "df": dof,
            "p_value": correlation_p_value(r, dof),
            "ci_low": F.tanh(F.atanh(r) - margin),
            "ci_high": F.tanh(F.atanh(r) + margin),
        }
    )


def group_means(rows: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """Return each group's row count ``n`` and ``avg_<measure>``, ignoring null and NaN separately per measure."""
    means = [F.avg(nan_to_null(name)).alias(f"avg_{name}") for name in measures]
    return rows.groupBy(group).agg(F.count("*").alias("n"), *means)


def mean_and_sd(rows: DataFrame, measure: str) -> DataFrame:
    """Return one row with the count ``n``, ``mean`` and sample standard deviation ``sd``, ignoring null and NaN."""
    value = nan_to_null(measure)
    return rows.agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("sd"),
    )
