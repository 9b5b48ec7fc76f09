"""Vocabulary comparisons between groups of texts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import pearson, total
from lexiloom.operators.joins import with_group_aggregates
from lexiloom.runtime.scratch import materialize


def compare_counts_to_baseline(
    tokens: DataFrame,
    group_col: str,
    other_groups: Sequence[str],
    baseline: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` in each of ``other_groups`` and ``baseline_n`` for every word found in any group.

    Absent words have a null count, never 0. A null word is counted like any other word.
    """

    def count_in(name: str) -> Column:
        return F.sum(F.when(F.col(group_col) == name, 1))

    if not other_groups:
        raise ValueError(f"there is no {group_col} to compare with {baseline!r}")
    cells = F.array(
        *[
            F.struct(F.lit(name).alias(group_col), count_in(name).alias("n"))
            for name in other_groups
        ]
    )
    wide = tokens.groupBy(*per, "word").agg(
        cells.alias("cells"), count_in(baseline).alias("baseline_n")
    )
    return wide.select(*per, "word", F.inline("cells"), "baseline_n")


def compare_proportions_to_baseline(
    tokens: DataFrame, group_col: str, other_groups: Sequence[str], baseline: str
) -> DataFrame:
    """Like ``compare_counts_to_baseline``, but return relative frequencies: ``proportion`` and ``baseline``."""
    counts = compare_counts_to_baseline(tokens, group_col, other_groups, baseline)
    totals = counts.groupBy(group_col).agg(
        F.sum("n").alias("total"), F.sum("baseline_n").alias("baseline_total")
    )
    # Safe to broadcast: there is only one row per name in ``other_groups``.
    return counts.join(F.broadcast(totals), group_col).select(
        group_col,
        "word",
        (F.col("n") / F.col("total")).alias("proportion"),
        (F.col("baseline_n") / F.col("baseline_total")).alias("baseline"),
    )


def divergence(proportions: DataFrame) -> DataFrame:
    """Keep words with both proportions, and add their absolute difference and log-log plot coordinates."""
    return proportions.dropna(subset=["proportion", "baseline"]).withColumns(
        {
            "abs_diff": F.abs(F.col("baseline") - F.col("proportion")),
            "log_x": F.log10("proportion"),
            "log_y": F.log10("baseline"),
        }
    )


def compare_group_pairs(
    tokens: DataFrame, group_col: str, names: Sequence[str]
) -> DataFrame:
    """Return one row per pair of the named groups, in alphabetical order, including groups with no words.

    Each row has both token counts and the number of ``shared`` words. Over the shared words, ``overlap`` is the sum
    of the smaller proportion and ``r`` is the Pearson correlation of the proportions.
    """
    names = sorted(names)
    if len(names) < 2:
        raise ValueError(f"a comparison needs at least two of {group_col}")
    count_exprs = [F.sum(F.when(F.col(group_col) == name, 1)) for name in names]
    counts = materialize(tokens.groupBy("word").agg(F.array(*count_exprs).alias("n")))
    group_counts = [F.col("n")[i] for i in range(len(names))]
    group_totals = counts.agg(*map(total, group_counts)).first()

    def compare(first: int, second: int) -> Column:
        is_shared = group_counts[first].isNotNull() & group_counts[second].isNotNull()
        min_proportion = F.least(
            *(group_counts[i] / max(group_totals[i], 1) for i in (first, second))
        )
        return F.struct(
            F.lit(names[first]).alias(f"{group_col}1"),
            F.lit(names[second]).alias(f"{group_col}2"),
            total(group_counts[first]).alias("tokens1"),
            total(group_counts[second]).alias("tokens2"),
            F.count_if(is_shared).alias("shared"),
            total(F.when(is_shared, min_proportion)).alias("overlap"),
            pearson(group_counts[first], group_counts[second]).alias("r"),
        )

    pairs = F.array(*(compare(*pair) for pair in combinations(range(len(names)), 2)))
    return counts.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def vocabulary_shift(
    tokens: DataFrame, group_col: str, is_earlier: Column, is_later: Column
) -> DataFrame:
    """Return each word's count and proportion per group in the earlier and later periods, and the ``shift``.

    A word that is absent from a period has a count of 0 and a null proportion.
    """
    counts = tokens.filter(is_earlier | is_later).groupBy(group_col, "word")
    counts = counts.agg(
        F.count_if(is_earlier).alias("n_earlier"), F.count_if(is_later).alias("n_later")
    )
    totals = with_group_aggregates(
        counts,
        counts,
        [group_col],
        all_earlier=F.sum("n_earlier"),
        all_later=F.sum("n_later"),
    )
    before, after = (
        F.try_divide(F.nullifzero(f"n_{period}"), f"all_{period}")
        for period in ("earlier", "later")
    )
    shift = F.zeroifnull(after) - F.zeroifnull(before)
    proportion_cols = {"share_earlier": before, "share_later": after, "shift": shift}
    return totals.withColumns(proportion_cols).select(*counts.columns, *proportion_cols)


def leave_one_out_correlation(counts: DataFrame, document_col: str) -> DataFrame:
    """Correlate each document's word counts with the combined counts of all other documents.

    Returns the number of ``words``, the number ``shared`` with other documents, and ``r`` over the shared words.
    Pearson's r is scale-invariant, so this is also the correlation of the proportions.
    """
    with_corpus_counts = with_group_aggregates(
        counts, counts, ["word"], corpus_n=F.sum("n")
    )
    with_rest_counts = with_corpus_counts.withColumn(
        "rest_n", F.nullifzero(F.col("corpus_n") - F.col("n"))
    )
    return with_rest_counts.groupBy(document_col).agg(
        F.count("*").alias("words"),
        F.count("rest_n").alias("shared"),
        pearson(F.col("n"), F.col("rest_n")).alias("r"),
    )
