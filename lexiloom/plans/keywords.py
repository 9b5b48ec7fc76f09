"""TF-IDF keyword extraction for books and documents. Stop words are kept because IDF downweights them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.operators.frequency import text_tf_idf, tf_idf
from lexiloom.operators.ranking import (
    with_row_number,
    get_top_k_with_ties,
    with_axis_order,
)
from lexiloom.plans.common import read_book_counts
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.bucketed import BucketedCounts
from lexiloom.sources.inputs import fingerprint_inputs, read_input, read_repartitioned
from lexiloom.sources.word_counts import StoredWordCounts


def word_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for every word in every book. A word that appears in all books scores 0."""
    return tf_idf(read_book_counts(spark, data_dir), "book", "word")


def top_tf_idf(spark: SparkSession, data_dir: str, *, top: int = 15) -> DataFrame:
    """Return each book's top words by TF-IDF, including ties, with a chart axis order shared by all books."""
    weights = word_tf_idf(spark, data_dir).select("book", "word", "n", "tf_idf")
    return with_axis_order(
        get_top_k_with_ties(weights, top, round_score("tf_idf"), ["book"]),
        "word",
        F.max("tf_idf"),
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (book, word) pairs globally by TF-IDF. ``position`` 1 has the highest score."""
    weights = word_tf_idf(spark, data_dir).select("book", "word", "tf_idf")
    return with_row_number(
        weights, "position", [round_score("tf_idf").desc(), "book", "word"]
    )


def refresh_tf_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new books and editions into the stored word counts and recompute TF-IDF.

    The first run seeds ``word_counts`` from ``book_lines``; every run then applies ``book_files``.
    """
    counts = StoredWordCounts(resolve_output_location(spark, output_dir))
    if not counts.exists():
        counts.seed(read_book_counts(spark, data_dir))
    counts.apply_files(read_input(spark, data_dir, "book_files"))
    return tf_idf(counts.read(), "book", "word")


def bucketed_term_frequency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    books: Sequence[str] = ()
) -> DataFrame:
    """Return word counts with per-book totals, using bucketed tables to join without a shuffle.

    Writes ``bucketed_counts``, ``bucketed_totals`` and ``word_rarities``. As long as ``book_lines`` is unchanged,
    later runs read only these tables, regardless of the ``books`` filter.
    """
    return _load_bucketed_counts(spark, data_dir, output_dir).with_totals(books)


def bucketed_tf_idf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    books: Sequence[str] = ()
) -> DataFrame:
    """Compute TF-IDF for the selected books (all by default) from precomputed corpus-wide counts.

    Uses the same tables as ``bucketed_term_frequency``.
    """
    return _load_bucketed_counts(spark, data_dir, output_dir).tf_idf(books)


def document_keywords(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """Return the top words by TF-IDF for each document in a generic text table, including ties."""
    weights = text_tf_idf(
        read_repartitioned(spark, data_dir, "documents", "doc_id"), "doc_id"
    )
    # Groups are small because all of a document's words come from a single input row.
    return get_top_k_with_ties(
        weights, top, round_score("tf_idf"), ["doc_id"], small_groups=True
    )


def _load_bucketed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> BucketedCounts:
    counts = BucketedCounts(resolve_output_location(spark, output_dir))
    counts.ensure(
        lambda: read_book_counts(spark, data_dir),
        fingerprint_inputs(spark, data_dir, "book_lines"),
    )
    return counts
