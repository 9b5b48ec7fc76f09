"""Likelihood-ratio change point detection for daily proportions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.operators.joins import join_lookup, alias_columns
from lexiloom.operators.ranking import get_top_k


def detect_change_points(
    daily_counts: DataFrame, daily_totals: DataFrame, per: Sequence[str]
) -> DataFrame:
    """For each ``per`` group, find the split of the days into two segments whose proportions best fit its counts.

    ``daily_totals`` has the total ``units`` for each ``day``. ``daily_counts`` has the number of those units that match
    a group, ``holders``, for the days where it is non-zero. Returns the first day of the later segment as
    ``changed_on``, ``share_before``, ``share_after``, and their G statistic as ``evidence``. Ties resolve to the
    earliest day. With fewer than two days there is no change point.

    The statistic is convex over runs of zero-count days, so the best split is adjacent to a non-zero day. Only those
    splits are evaluated, so rare groups can stay sparse. Each window partition has at most one row per day.
    """
    running_window = Window.orderBy("day")
    global_window = Window.partitionBy()
    calendar = daily_totals.withColumns(
        {
            "next_day": F.lead("day").over(running_window),
            "units_so_far": F.sum("units").over(running_window),
            "all_units": F.sum("units").over(global_window),
        }
    )
    by_group = Window.partitionBy(*per)
    sums = {
        "so_far": F.sum("holders").over(by_group.orderBy("day")),
        "all_holders": F.sum("holders").over(by_group),
    }
    joined = join_lookup(daily_counts.withColumns(sums), calendar, ["day"])

    split_before = _cut(
        F.col("day"),
        F.col("so_far") - F.col("holders"),
        F.col("units_so_far") - F.col("units"),
    )
    split_after = _cut(F.col("next_day"), F.col("so_far"), F.col("units_so_far"))
    candidates = joined.select(
        *per, "all_holders", "all_units", F.inline(F.array(split_before, split_after))
    )
    early = F.col("early_holders"), F.col("early_units")
    late = F.col("all_holders") - early[0], F.col("all_units") - early[1]
    scored = candidates.filter((early[1] > 0) & (late[1] > 0)).select(
        *per,
        "changed_on",
        F.try_divide(*early).alias("share_before"),
        F.try_divide(*late).alias("share_after"),
        (2 * (_log_likelihood_gain(*early) + _log_likelihood_gain(*late))).alias(
            "evidence"
        ),
    )
    return get_top_k(
        scored, 1, [round_score("evidence").desc(), "changed_on"], per
    ).drop("rank")


def _cut(day: Column, successes: Column, trials: Column) -> Column:
    return F.struct(
        *alias_columns(
            {"changed_on": day, "early_holders": successes, "early_units": trials}
        )
    )


def _log_likelihood_gain(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood gain from fitting a segment with its own proportion instead of the overall one."""

    def term(observed: Column, overall: Column) -> Column:
        ratio = F.try_divide(
            observed.cast("double") * F.col("all_units"),
            trials.cast("double") * overall,
        )
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    return term(successes, F.col("all_holders")) + term(
        trials - successes, F.col("all_units") - F.col("all_holders")
    )
