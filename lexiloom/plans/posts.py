"""Word, n-gram and hashtag jobs over all posts, regardless of topic. Posts are deduplicated by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.functions.text import hashtags_in, letters
from lexiloom.operators.cooccurrence import symmetrize_pairs, post_correlations
from lexiloom.operators.joins import labels, union_tagged
from lexiloom.operators.ranking import get_top_k_with_ties
from lexiloom.operators.tokens import phrases, with_word_counts
from lexiloom.operators.topics import CUSTOM_STOP_WORDS
from lexiloom.plans.common import read_archive, read_post_words, read_posts
from lexiloom.sources.inputs import read_input


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize posts into one lowercase word per row, with its position and its letters-only form."""
    return read_post_words(spark, data_dir).withColumn("letters", letters("word"))


def tokenize_ngrams(
    spark: SparkSession, data_dir: str, *, sizes: Sequence[int] = (2, 4)
) -> DataFrame:
    """Generate word n-grams of the given ``sizes`` within each post."""
    return phrases(read_posts(spark, data_dir).select("id", "text"), sizes)


def load_stop_words(
    spark: SparkSession, data_dir: str, *, custom: Sequence[str] = CUSTOM_STOP_WORDS
) -> DataFrame:
    """Combine the standard and custom stop word lists and count each stop word's occurrences in posts."""
    stop_lists = {
        "standard": read_input(spark, data_dir, "stop_words"),
        "custom": labels(spark, "word", custom),
    }
    stop_words = (
        union_tagged(stop_lists, "list")
        .filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            *[F.some(F.col("list") == name).alias(f"in_{name}") for name in stop_lists]
        )
    )
    return with_word_counts(stop_words, read_post_words(spark, data_dir))


def hashtag_correlations(
    spark: SparkSession, data_dir: str, *, min_posts: int = 10, top: int = 6
) -> DataFrame:
    """Return the most correlated hashtags for each hashtag in at least ``min_posts`` posts, for further study."""
    posts = read_archive(spark, data_dir)
    post_hashtags = posts.select(
        "id", F.explode(hashtags_in("text")).alias("word")
    ).distinct()
    pairs = symmetrize_pairs(post_correlations(post_hashtags, min_posts))
    top_pairs = get_top_k_with_ties(pairs, top, round_score("correlation"), ["item1"])
    return top_pairs.withColumnsRenamed({"item1": "hashtag", "item2": "partner"})
