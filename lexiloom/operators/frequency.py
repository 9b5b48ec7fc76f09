"""Weights and distributions derived from term counts: tables with one count ``n`` per document and term."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.text import words
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.operators.ranking import with_row_number
from lexiloom.operators.tokens import count_items
from lexiloom.runtime.parts import repartition_by_size
from lexiloom.runtime.scratch import materialize, materialize_with_metrics

# Conventional Zipf coefficients for English novels: log10(frequency) = intercept + slope * log10(rank).
ZIPF_INTERCEPT = -0.62
ZIPF_SLOPE = -1.1

_RANKS_PER_ROW = 4096
# Limits on the broadcast document frequency table: number of words, and bytes per word.
_COMMON_WORDS, _COMMON_BYTES = 1 << 17, 64


def with_totals(counts: DataFrame, document: str) -> DataFrame:
    """Add ``total``, the sum of the term counts in the row's document."""
    return with_group_aggregates(counts, counts, [document], total=F.sum("n"))


def tf_idf(
    counts: DataFrame, document: str, term: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf``, treating each ``per`` group as a separate corpus.

    idf is ln(documents / documents with the term). It is not smoothed, unlike MLlib's, so a term found in
    every document has a weight of exactly 0. All branches of the plan read ``n``, which lets them reuse the
    shuffle that produced the counts instead of tokenizing the corpus again.
    """
    totals = counts.groupBy(*per, document).agg(F.sum("n").alias("_total"))
    doc_stats = with_group_aggregates(
        totals, totals, per, _documents=F.count_if(F.col("_total") > 0)
    )
    doc_freqs = counts.groupBy(*per, term).agg(
        F.count_if(F.col("n") > 0).alias("_holders")
    )
    # Most terms, and nearly all long phrases, occur in a single document and need no lookup.
    shared_terms = doc_freqs.filter(F.col("_holders") > 1)
    joined = join_lookup(
        join_lookup(counts, shared_terms, [*per, term]), doc_stats, [*per, document]
    )
    tf = F.try_divide("n", "_total")
    idf = F.log(F.col("_documents") / F.coalesce("_holders", F.lit(1)))
    return joined.select(
        *counts.columns, tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    )


def text_tf_idf(texts: DataFrame, document: str) -> DataFrame:
    """Compute word TF-IDF for single-row documents, returning ``document``, ``word``, ``n`` and ``tf_idf``.

    Document length and word counts are computed within each row. Document frequencies are broadcast for a bounded
    set of the most common words, which account for most rows, so only the other words need a shuffle join.
    Each document ends up in one partition. Rows with the same ID form one document, and their counts are summed.
    """
    ids = (
        texts.groupBy(document)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(document)
    )
    dup_ids, dup_metrics = materialize_with_metrics(ids, ids=F.count("*"))
    term_counts = _count_terms_per_text(
        (
            join_lookup(texts, dup_ids, [document], "left_anti")
            if dup_metrics.ids
            else texts
        ),
        document,
    )
    if dup_metrics.ids:
        dup_counts = _count_terms_per_text(
            join_lookup(texts, dup_ids, [document], "left_semi"), document
        )
        term_counts = term_counts.union(
            dup_counts.groupBy(document, "total", "word").agg(
                F.sum("n"), F.some("is_first")
            )
        )
    counts, metrics = materialize_with_metrics(
        term_counts, cells=F.count("*"), documents=F.count_if("is_first")
    )
    doc_freqs = materialize(counts.groupBy("word").agg(F.count("*").alias("holders")))
    short_words = doc_freqs.filter(F.octet_length("word") <= _COMMON_BYTES)
    common_words = F.broadcast(
        materialize(short_words.orderBy(F.desc("holders"), "word").limit(_COMMON_WORDS))
    )
    other_counts = join_lookup(
        counts.join(common_words, "word", "left_anti"), doc_freqs, ["word"]
    )
    joined = repartition_by_size(
        counts.join(common_words, "word").unionByName(other_counts),
        metrics.cells,
        document,
    )
    weight = F.col("n") / F.col("total") * F.log(metrics.documents / F.col("holders"))
    return joined.select(document, "word", "n", weight.alias("tf_idf"))


def _count_terms_per_text(texts: DataFrame, document: str) -> DataFrame:
    """Return each text's ``total`` word count and the count ``n`` per ``word``; ``is_first`` flags its first word."""
    tokenized = texts.select(document, F.explode(F.array(words("text"))).alias("words"))
    counts = count_items(
        tokenized.withColumns({"total": F.size("words"), "_first": F.get("words", 0)}),
        "words",
    )
    return counts.select(
        document,
        "total",
        "word",
        "n",
        (F.col("word") == F.col("_first")).alias("is_first"),
    )


def frequency_histogram(
    counts: DataFrame, document: str, upper: float, bins: int
) -> DataFrame:
    """Count each document's ``words`` in ``bins`` equal-width frequency bins from 0 to ``upper``.

    Words with a frequency above ``upper`` are excluded. Binning uses integer arithmetic, so a frequency on a
    bin edge always goes to the higher bin, except for ``upper`` itself, which belongs to the last bin.
    """
    if upper <= 0 or bins < 1:
        raise ValueError(
            f"need a positive upper limit and at least one bin, got {upper} and {bins}"
        )
    width = Fraction(str(upper)) / bins
    scaled_n = F.col("n") * width.denominator
    scaled_total = F.col("total") * width.numerator
    bin_number = F.least(
        F.call_function("div", scaled_n, scaled_total) + 1, F.lit(bins)
    ).cast("int")
    in_range = with_totals(counts, document).filter(scaled_n <= scaled_total * bins)
    bin_counts = in_range.groupBy(document, bin_number.alias("bin")).agg(
        F.count("*").alias("words")
    )
    return bin_counts.select(
        document,
        "bin",
        ((F.col("bin") - 1) * width.numerator / width.denominator).alias("bin_low"),
        (F.col("bin") * width.numerator / width.denominator).alias("bin_high"),
        "words",
    )


def rank_by_frequency(
    counts: DataFrame,
    document: str,
    term: str,
    intercept: float = ZIPF_INTERCEPT,
    slope: float = ZIPF_SLOPE,
) -> DataFrame:
    """Add ``total``, ``rank``, ``term_frequency`` and ``expected_tf``, the frequency predicted by Zipf's law."""
    ranked = with_row_number(
        with_totals(counts, document), "rank", [F.desc("n"), term], [document]
    )
    return ranked.withColumns(
        {
            "term_frequency": F.col("n") / F.col("total"),
            "expected_tf": F.pow(F.lit(10.0), intercept + slope * F.log10("rank")),
        }
    )


def frequency_spectrum(counts: DataFrame, document: str) -> DataFrame:
    """Return the number of ``tied`` words and their ``last`` rank for each document and ``frequency``.

    A document of T words has fewer than sqrt(2T) distinct counts, so the spectrum is small enough for a
    window function even when the vocabulary is not.
    """
    doc_window = Window.partitionBy(document)
    spectrum = counts.groupBy(document, "n").agg(F.count("*").alias("tied"))
    return spectrum.select(
        document,
        (F.col("n") / F.sum(F.col("n") * F.col("tied")).over(doc_window)).alias(
            "frequency"
        ),
        "tied",
        F.sum("tied").over(doc_window.orderBy(F.desc("n"))).alias("last"),
    )


def frequency_quantiles(
    counts: DataFrame, document: str, percents: Sequence[int]
) -> DataFrame:
    """Return the word frequency ``quantile`` and vocabulary size ``words`` for each document and ``percent``."""
    cumulative_words = F.col("words") - F.col("last") + F.col("tied")
    return (
        frequency_spectrum(counts, document)
        .withColumn("words", F.max("last").over(Window.partitionBy(document)))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(100 * cumulative_words >= F.col("percent") * F.col("words"))
        .groupBy(document, "percent", "words")
        .agg(F.min("frequency").alias("quantile"))
    )


def fit_zipf_lines(counts: DataFrame, document: str) -> DataFrame:
    """Fit log10(frequency) on log10(rank) by least squares per document. The fit is null if all words tie.

    Tied words have consecutive ranks, so ranks are derived from the frequency spectrum without sorting words.
    """
    spectrum = frequency_spectrum(counts, document).withColumn(
        "y", F.log10("frequency")
    )
    # Half of a vocabulary can tie at one occurrence, so chunk long rank ranges and repartition to avoid skew.
    chunk_starts = F.sequence(
        F.col("last") - F.col("tied") + 1, F.col("last"), F.lit(_RANKS_PER_ROW)
    )
    chunks = spectrum.withColumn("first", F.explode(chunk_starts)).repartition(
        document, "first"
    )
    ranks = F.sequence(
        "first", F.least(F.col("first") + (_RANKS_PER_ROW - 1), F.col("last"))
    )
    points = chunks.select(document, "y", F.explode(ranks).alias("rank")).withColumn(
        "x", F.log10("rank")
    )
    has_variance = F.min("y") < F.max("y")
    return points.groupBy(document).agg(
        F.count("*").alias("words"),
        F.when(has_variance, F.regr_slope("y", "x")).alias("slope"),
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_variance, F.regr_r2("y", "x")).alias("r2"),
    )
