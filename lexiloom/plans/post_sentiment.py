"""Sentiment analysis of all posts. Stop words are kept, and lexicon entries are matched exactly as stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.graphs.threads import find_thread_roots
from lexiloom.operators.joins import union_tagged
from lexiloom.operators.matrices import to_dense_matrix
from lexiloom.operators.sentiment import (
    EMOTIONS,
    NEGATORS,
    POLARITIES,
    count_matches,
    get_distinctive_words,
    leading_words,
    polarity_weights,
    score_groups,
    score_with_negation,
)
from lexiloom.operators.tokens import count_by, with_word_counts
from lexiloom.plans.common import read_post_words, read_posts
from lexiloom.runtime.scratch import materialize, resolve_output_location
from lexiloom.sources.inputs import fingerprint_inputs, read_input
from lexiloom.sources.lexicons import deduplicate_lexicon_entries, parse_lexicon_lines
from lexiloom.sources.post_scores import StoredScores
from lexiloom.sources.quarantine import rejected
from lexiloom.sources.tables import Table
from lexiloom.sources.lexicons import LEXICON_KINDS


def lexicon_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the AFINN, Bing and NRC lexicons into one table, tagging each row with its source lexicon."""
    lexicons = {kind: read_input(spark, data_dir, kind) for kind in LEXICON_KINDS}
    return union_tagged(lexicons, "lexicon").select(
        "word", "value", "sentiment", "lexicon"
    )


def lexicon_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are positive in one lexicon and negative in another, with their usage counts in posts."""
    weights = {
        kind: polarity_weights(read_input(spark, data_dir, kind))
        for kind in LEXICON_KINDS
    }
    is_positive = F.col("positive") == 1
    is_negative = F.col("negative") == 1
    polarity = (
        F.when(is_positive & is_negative, "both")
        .when(is_positive, "positive")
        .when(is_negative, "negative")
    )

    def get_lexicon_value(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("lexicon") == kind, value))

    entries = (
        union_tagged(weights, "lexicon")
        .groupBy("word")
        .agg(
            get_lexicon_value("afinn", F.col("sentiment")).alias("afinn_value"),
            get_lexicon_value("bing", polarity).alias("bing_polarity"),
            get_lexicon_value("nrc", polarity).alias("nrc_polarity"),
            (
                F.some(is_positive)
                & F.some(is_negative)
                & (F.count_if(is_positive | is_negative) > 1)
            ).alias("disputed"),
        )
    )
    conflicts = materialize(entries.filter("disputed").drop("disputed"))
    counts_per_post = count_by(
        read_post_words(spark, data_dir).join(conflicts, "word", "left_semi"),
        "word",
        "id",
    )
    usage = counts_per_post.groupBy("word").agg(
        F.sum("n").alias("n"), F.count("*").alias("posts")
    )
    return conflicts.join(usage, "word", "left").fillna(0, ["n", "posts"])


def emotion_words(
    spark: SparkSession, data_dir: str, *, emotion: str = "surprise"
) -> DataFrame:
    """Return the NRC words for one emotion with their counts in posts. Unused words have a count of 0."""
    entries = (
        read_input(spark, data_dir, "nrc")
        .filter(F.col("sentiment") == emotion)
        .distinct()
    )
    return with_word_counts(entries, read_post_words(spark, data_dir))


def sentiment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative words used in posts. Context is ignored: 'not good' counts as 'good'."""
    return count_matches(
        read_post_words(spark, data_dir), read_input(spark, data_dir, "bing")
    )


def top_sentiment_words(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the words that contribute most to each polarity in posts, including ties, with a chart axis order."""
    return leading_words(sentiment_word_counts(spark, data_dir), top)


def comparison_cloud(
    spark: SparkSession, data_dir: str, *, top: int = 100, weighted: bool = True
) -> DataFrame:
    """Compute word cloud weights for each polarity's most distinctive words, using labels shared by Bing and NRC.

    If ``weighted`` is false, each word counts once regardless of its frequency.
    """
    shared_entries = read_input(spark, data_dir, "bing").intersect(
        read_input(spark, data_dir, "nrc")
    )
    matches = count_matches(read_post_words(spark, data_dir), shared_entries)
    return get_distinctive_words(
        matches if weighted else matches.withColumn("n", F.lit(1)), top
    )


def emotion_cloud(spark: SparkSession, data_dir: str, *, top: int = 100) -> DataFrame:
    """Compute word cloud weights for the most distinctive words of each emotion or polarity in posts."""
    return get_distinctive_words(_count_emotion_matches(spark, data_dir), top)


def cast_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the posts' emotion word counts into a dense, zero-filled word-by-sentiment matrix."""
    return to_dense_matrix(
        _count_emotion_matches(spark, data_dir),
        "word",
        "sentiment",
        EMOTIONS + POLARITIES,
    )


def post_sentiment_scores(
    spark: SparkSession, data_dir: str, *, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Score each post with and without negation handling, which flips the sign of words that follow a negator."""
    afinn = read_input(spark, data_dir, "afinn")
    return score_with_negation(read_posts(spark, data_dir), afinn, ["id"], negators)


def rescore_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored post scores with a user-supplied AFINN version and return the changes.

    The first run scores every post with ``afinn`` and writes ``post_scores``. Each run then applies the version in
    ``lexicon_files``, rescoring only posts that contain a changed word, and writes invalid lexicon lines to
    ``rejected_edition_lines``. Reapplying the same version is idempotent.
    """
    output = resolve_output_location(spark, output_dir)
    scores = StoredScores(output)
    fingerprint = fingerprint_inputs(spark, data_dir, "posts", "afinn")
    scores.ensure(
        lambda: read_posts(spark, data_dir),
        read_input(spark, data_dir, "afinn"),
        fingerprint,
    )
    lines = read_input(spark, data_dir, "lexicon_files").filter(
        F.col("lexicon") == "afinn"
    )
    parsed = parse_lexicon_lines(lines)
    Table(output / "rejected_edition_lines").replace(rejected(parsed, lines.columns))
    scores.move_to(deduplicate_lexicon_entries(parsed).select("word", "value"))
    return scores.changes()


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group replies of any depth into threads and return each root post's score with the total score of its replies."""
    afinn = read_input(spark, data_dir, "afinn")
    scores = score_groups(
        read_posts(spark, data_dir, "reply_to_sid"), afinn, ["id", "reply_to_sid"]
    )
    posts = materialize(scores.select("id", "reply_to_sid", "value"))
    threads = (
        find_thread_roots(posts)
        .join(posts, "id")
        .groupBy("root_id")
        .agg(
            F.count("*").alias("replies"),
            F.max("depth").cast("int").alias("depth"),
            F.sum("value").alias("reply_score"),
        )
    )
    roots = posts.select(
        F.col("id").alias("root_id"), F.col("value").alias("root_score")
    )
    return threads.join(roots, "root_id").select(
        "root_id", "replies", "depth", "root_score", "reply_score"
    )


def _count_emotion_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_matches(
        read_post_words(spark, data_dir), read_input(spark, data_dir, "nrc")
    )
