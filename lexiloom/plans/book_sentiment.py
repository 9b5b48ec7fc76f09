"""Sentiment analysis jobs for books. Stop words are kept, and lexicon entries are matched without normalization.

A trajectory is a series of scores for blocks of ``block_lines`` lines, numbered by ``index``. Blocks with no
lexicon match are omitted. Jobs process all books unless ``books`` specifies a subset.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiloom.functions.numeric import DECIMALS, pearson
from lexiloom.operators.lines import (
    SECTION_LINES,
    ngrams_across_lines,
    number_lines,
    filter_books,
    get_section_index,
)
from lexiloom.operators.ranking import with_row_number
from lexiloom.operators.sentiment import (
    AFINN,
    BING,
    NEGATORS,
    NRC,
    POLARITIES,
    count_matches,
    count_negated,
    label_weights,
    get_top_contributions,
    leading_words,
    score_by_method,
    score_groups,
)
from lexiloom.plans.common import read_book_words, read_lexicons
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.inputs import fingerprint_inputs, read_input, read_stored_table
from lexiloom.sources.tables import Table


def lexicon_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    block_lines: int = SECTION_LINES,
) -> DataFrame:
    """Compute each book's sentiment trajectory under all three lexicons.

    AFINN sums word scores, so its count columns are null. Bing and NRC count positive and negative words.
    """
    blocks = _score_blocks(
        spark, data_dir, [AFINN, BING, NRC], books, block_lines
    ).filter(F.col("matched") > 0)
    count_cols = [
        F.when(F.col("method") != AFINN, F.col(polarity)).alias(polarity)
        for polarity in POLARITIES
    ]
    return blocks.select("book", "method", "index", *count_cols, "sentiment")


def afinn_trajectory(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    block_lines: int = SECTION_LINES,
) -> DataFrame:
    """Sum the word scores in each block of each book. Requires only the AFINN lexicon."""
    blocks = _score_blocks(spark, data_dir, [AFINN], books, block_lines).filter(
        F.col("matched") > 0
    )
    return blocks.select("book", "method", "index", "sentiment")


def net_sentiment_trajectory(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    block_lines: int = SECTION_LINES,
) -> DataFrame:
    """Compute positive minus negative word counts per book and block. Requires only the Bing and NRC lexicons."""
    blocks = _score_blocks(spark, data_dir, [BING, NRC], books, block_lines).filter(
        F.col("matched") > 0
    )
    return blocks.select("book", "method", "index", *POLARITIES, "sentiment")


def trajectory_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    books: Sequence[str] = (),
    block_lines: int = SECTION_LINES,
) -> DataFrame:
    """Compute the Pearson correlation for each book and pair of lexicons, over the blocks scored by both."""
    methods = sorted([AFINN, BING, NRC])
    score = F.when(F.col("matched") > 0, F.col("sentiment"))

    def build_score_pair(method1: str, method2: str) -> Column:
        x, y = (
            F.max(F.when(F.col("method") == method, score))
            for method in (method1, method2)
        )
        return F.struct(
            F.lit(method1).alias("method1"),
            F.lit(method2).alias("method2"),
            x.alias("x"),
            y.alias("y"),
        )

    score_pairs = F.array(
        *[build_score_pair(*method_pair) for method_pair in combinations(methods, 2)]
    )
    return (
        _score_blocks(spark, data_dir, methods, books, block_lines)
        .groupBy("book", "index")
        .agg(score_pairs.alias("pairs"))
        .select("book", F.inline("pairs"))
        .groupBy("book", "method1", "method2")
        .agg(
            F.regr_count("x", "y").alias("blocks"),
            F.round(pearson(F.col("x"), F.col("y")), DECIMALS).alias("r"),
        )
    )


def book_polarity_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    books: Sequence[str] = (),
    stored_tokens: str | None = None,
) -> DataFrame:
    """Count each positive and negative word per book, using a stored token table.

    ``stored_tokens`` is the path to a table with one row per ``book`` and ``word`` occurrence, such as
    ``annotated_tokens``. If omitted, the job uses ``book_tokens``, writing it first if it is missing or stale.
    """
    if stored_tokens:
        tokens = read_stored_table(spark, stored_tokens, "book string, word string")
    else:
        table = Table(resolve_output_location(spark, output_dir) / "book_tokens")
        tokens = table.ensure(
            lambda: read_book_words(spark, data_dir),
            fingerprint_inputs(spark, data_dir, "book_lines"),
        )
    matches = count_matches(
        filter_books(tokens, books), read_input(spark, data_dir, "bing"), ["book"]
    )
    return matches.select("book", "sentiment", "word", "n")


def book_sentiment_words(
    spark: SparkSession, data_dir: str, *, books: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """List each book's most frequent positive and negative words, including ties, with plot order in ``level``."""
    tokens = filter_books(read_book_words(spark, data_dir), books)
    matches = count_matches(tokens, read_input(spark, data_dir, "bing"), ["book"])
    return leading_words(matches, top, ["book"])


def chapter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative words per chapter, and rank each book's chapters by descending negative share."""
    lines = number_lines(read_input(spark, data_dir, "book_lines"))
    weights = label_weights(read_input(spark, data_dir, "bing"), POLARITIES)
    chapters = (
        score_groups(lines, weights, ["book", "chapter"])
        .filter(F.col("tokens") > 0)
        .select("book", "chapter", "tokens", "positive", "negative")
        .withColumn("negative_share", F.col("negative") / F.col("tokens"))
    )
    ranked = with_row_number(
        chapters, "rank", [F.desc("negative_share"), "chapter"], ["book"]
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def negated_words(
    spark: SparkSession, data_dir: str, *, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Count the AFINN words that directly follow a negator in books, including across line breaks."""
    bigrams = ngrams_across_lines(read_input(spark, data_dir, "book_lines"), 2)
    return count_negated(bigrams, read_input(spark, data_dir, "afinn"), negators)


def negation_contribution(
    spark: SparkSession,
    data_dir: str,
    *,
    negators: Sequence[str] = ("not", "no", "without"),
    top: int = 20,
) -> DataFrame:
    """For each negator, list the negated words that distort sentiment scores most, with plot order in ``level``.

    ``contribution`` is the amount the word adds to a score that ignores negation, so its sign is not flipped.
    """
    top_words = get_top_contributions(
        negated_words(spark, data_dir, negators=negators), top, "word2", ["word1"]
    )
    level = F.row_number().over(
        Window.partitionBy("word1").orderBy("contribution", "word2")
    )
    is_positive = (F.col("contribution") > 0).alias("is_positive")
    return top_words.select(
        "word1",
        "word2",
        "value",
        "n",
        "contribution",
        is_positive,
        "rank",
        level.alias("level"),
    )


def _score_blocks(
    spark: SparkSession,
    data_dir: str,
    methods: Sequence[str],
    books: Sequence[str],
    block_lines: int,
) -> DataFrame:
    lines = number_lines(filter_books(read_input(spark, data_dir, "book_lines"), books))
    blocks = lines.withColumn("index", get_section_index("linenumber", block_lines))
    return score_by_method(
        blocks, read_lexicons(spark, data_dir, methods), ["book", "index"]
    )
