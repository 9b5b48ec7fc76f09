"""N-gram jobs for books.

N-grams span line breaks but never cross book boundaries. They are built before stop words are removed, so
the words on either side of a stop word are never treated as adjacent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.arrays import word_columns
from lexiloom.operators.frequency import tf_idf
from lexiloom.operators.lines import hashed_ngrams_across_lines, ngrams_across_lines
from lexiloom.operators.sketches import (
    estimate_distinct_with_rollup,
    find_heavy_hitters,
)
from lexiloom.operators.tokens import count_by, drop_stop_words
from lexiloom.runtime.scratch import materialize
from lexiloom.sources.inputs import read_input


def bigram_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all bigrams in the corpus, including those with stop words."""
    bigrams = ngrams_across_lines(read_input(spark, data_dir, "book_lines"), 2)
    return count_by(_concat_ngram_words(bigrams, 2, "bigram"), "bigram")


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in the corpus that contain no stop words."""
    return count_by(_read_clean_ngrams(spark, data_dir, 2), "word1", "word2")


def quadrograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every 4-gram occurrence that contains no stop words."""
    return _read_clean_ngrams(spark, data_dir, 4)


def bigram_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each book's bigrams, excluding those with stop words."""
    return _phrase_tf_idf(spark, data_dir, 2, "bigram")


def quadrogram_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each book's 4-grams, excluding those with stop words."""
    return _phrase_tf_idf(spark, data_dir, 4, "quadrogram")


def approx_ngram_vocabulary(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Estimate the number of distinct n-grams per book, to help size the expensive n-gram jobs.

    Rows with a null book contain the corpus-wide estimates.
    """
    hashes = hashed_ngrams_across_lines(
        read_input(spark, data_dir, "book_lines"), sizes
    )
    return estimate_distinct_with_rollup(
        hashes, "book", "n", {n: f"hash{n}" for n in sizes}
    )


def approx_frequent_quadrograms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0002
) -> DataFrame:
    """Find the most frequent 4-grams (heavy hitters) in the corpus without keeping a count for every 4-gram."""
    occurrences = _concat_ngram_words(quadrograms(spark, data_dir), 4, "quadrogram")
    return find_heavy_hitters(occurrences, "quadrogram", min_share, min_count=2)


def _read_clean_ngrams(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    ngrams = ngrams_across_lines(read_input(spark, data_dir, "book_lines"), n)
    return drop_stop_words(
        ngrams, read_input(spark, data_dir, "stop_words"), word_columns(n)
    )


def _concat_ngram_words(runs: DataFrame, n: int, name: str) -> DataFrame:
    return runs.select("book", F.concat_ws(" ", *word_columns(n)).alias(name))


def _phrase_tf_idf(spark: SparkSession, data_dir: str, n: int, name: str) -> DataFrame:
    counts = count_by(
        _concat_ngram_words(_read_clean_ngrams(spark, data_dir, n), n, name),
        "book",
        name,
    )
    return tf_idf(materialize(counts), "book", name)
