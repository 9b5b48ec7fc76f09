"""Correlation statistics and helpers for stable comparison of floating-point scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9

# Floating-point error can leave a perfect correlation this far from 1.
_PERFECT_CORRELATION_TOLERANCE = 1e-14


def round_score(score: Column | str) -> Column:
    """Round a score half away from zero to ``DECIMALS`` places, for ranking and thresholds.

    Mathematically equal scores can differ in their last bits; rounding makes them tie. ``F.round``
    gives the same result but allocates a BigDecimal for every row.
    """
    scale = 10.0**DECIMALS
    return F.signum(score) * F.floor(F.abs(score) * scale + 0.5) / scale


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return Pearson's r over the rows where both values are non-null.

    Returns null for fewer than three rows or a constant column, where ``F.corr`` fails in ANSI mode. Constant
    columns are detected by min and max, because a variance merged across tasks may not be exactly 0.
    """
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    clamped_r = F.when(
        F.abs(r) > 1 - _PERFECT_CORRELATION_TOLERANCE, F.signum(r)
    ).otherwise(r)
    return F.when((F.regr_count(y, x) >= 3) & has_variance, clamped_r)


def phi_coefficient(
    n_both: Column | str, n_a: Column | str, n_b: Column | str, n_total: Column | str
) -> Column:
    """Compute the phi coefficient of two items from their joint and marginal counts over ``n_total`` observations.

    Equals Pearson's r of the two indicator vectors. Returns null if either item occurs in every observation.
    """
    c, a, b, n = (
        F.call_function("double", count) for count in (n_both, n_a, n_b, n_total)
    )
    return F.try_divide(n * c - a * b, F.sqrt((a * (n - a)) * (b * (n - b))))


def correlation_p_value(r: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of Pearson's r under Student's t; values below 1e-300 become 0.

    Spark has no t distribution, so this calls the incomplete beta function from the bundled Commons Math.
    The call uses reflection: apply it to aggregated results, not to every row of a large table.
    """
    beta_method = F.lit("org.apache.commons.math3.special.Beta"), F.lit(
        "regularizedBeta"
    )
    p_value = F.try_reflect(
        *beta_method, (1 - r) * (1 + r), degrees_of_freedom / 2.0, F.lit(0.5)
    ).cast("double")
    return (
        F.when(r.isNull(), None)
        .when((F.abs(r) == 1) | (p_value < 1e-300), 0.0)
        .otherwise(p_value)
    )
