"""Jobs that analyze book structure and vocabulary. Stop words are kept unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import DECIMALS
from lexiloom.functions.text import HEADING_PATTERN, is_heading, words
from lexiloom.operators.comparison import leave_one_out_correlation
from lexiloom.operators.frequency import (
    ZIPF_INTERCEPT,
    ZIPF_SLOPE,
    fit_zipf_lines,
    frequency_histogram,
    frequency_quantiles,
    rank_by_frequency,
    with_totals,
)
from lexiloom.operators.lines import number_lines
from lexiloom.operators.ranking import with_row_number
from lexiloom.operators.tokens import count_by, drop_stop_words, tokenize
from lexiloom.plans.common import read_book_counts, read_book_words
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.inputs import read_input
from lexiloom.sources.tables import Table


def annotated_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    heading: str = HEADING_PATTERN
) -> DataFrame:
    """Tokenize all books and annotate each word with its line and chapter number. Writes ``annotated_tokens``."""
    lines = number_lines(read_input(spark, data_dir, "book_lines"), heading)
    tokens = tokenize(lines.select("book", "linenumber", "chapter", "text"))
    return Table(
        resolve_output_location(spark, output_dir) / "annotated_tokens"
    ).replace(tokens)


def number_chapters(
    spark: SparkSession, data_dir: str, *, heading: str = HEADING_PATTERN
) -> DataFrame:
    """Return the heading, first and last line number and word count of each chapter in each book.

    Chapter numbers are sequential rather than parsed from headings. Text before the first heading is chapter 0.
    """
    lines = number_lines(read_input(spark, data_dir, "book_lines"), heading)
    return lines.groupBy("book", "chapter").agg(
        F.max(F.when(is_heading("text", heading), F.col("text"))).alias("heading"),
        F.min("linenumber").alias("first_line"),
        F.max("linenumber").alias("last_line"),
        F.sum(F.size(words("text"))).alias("tokens"),
    )


def frequent_words(
    spark: SparkSession, data_dir: str, *, above: int = 600
) -> DataFrame:
    """List the non-stop words that occur more than ``above`` times in the corpus, with plot order in ``level``."""
    counts = count_by(_read_content_words(spark, data_dir), "word").filter(
        F.col("n") > above
    )
    return with_row_number(counts, "level", ["n", "word"]).withColumn(
        "level", F.col("level").cast("int")
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per book and add the book's total word count."""
    return with_totals(read_book_counts(spark, data_dir), "book")


def tf_histogram(
    spark: SparkSession, data_dir: str, *, upper: float = 0.001, bins: int = 30
) -> DataFrame:
    """Build a histogram of each book's term frequencies up to ``upper``, to show the long tail."""
    return frequency_histogram(read_book_counts(spark, data_dir), "book", upper, bins)


def approx_tf_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Compute term frequency quantiles for each book, to help choose frequency cutoffs.

    Quantiles are computed from a histogram of word counts, which is exact and smaller than a quantile sketch.
    """
    quantiles = frequency_quantiles(read_book_counts(spark, data_dir), "book", percents)
    return quantiles.withColumnRenamed("quantile", "tf_estimate")


def zipf_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    intercept: float = ZIPF_INTERCEPT,
    slope: float = ZIPF_SLOPE
) -> DataFrame:
    """Rank each book's words by frequency and add the frequency predicted for that rank by a fixed Zipf line."""
    return rank_by_frequency(
        read_book_counts(spark, data_dir), "book", "word", intercept, slope
    )


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Zipf line to each book, for comparison with the fixed line in ``zipf_ranks``."""
    return fit_zipf_lines(read_book_counts(spark, data_dir), "book")


def book_vocabulary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each book's relative frequencies of non-stop words with the rest of the corpus, to find outliers."""
    counts = count_by(_read_content_words(spark, data_dir), "book", "word")
    return leave_one_out_correlation(counts, "book").withColumn(
        "r", F.round("r", DECIMALS)
    )


def _read_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_stop_words(
        read_book_words(spark, data_dir), read_input(spark, data_dir, "stop_words")
    )
