"""Sentiment analysis by hashtag topic. Scoring keeps stop words and matches lexicon entries exactly as stored."""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiloom.functions.numeric import total
from lexiloom.functions.times import utc_day
from lexiloom.operators.sentiment import (
    EMOTIONS,
    NEGATORS,
    count_matches,
    count_negated,
    get_distinctive_words,
    label_weights,
    get_top_contributions,
    rank_sentiment_words,
    score_by_method,
    score_groups,
)
from lexiloom.operators.tokens import drop_stop_words, ngrams, tokenize
from lexiloom.operators.topics import CUSTOM_STOP_WORDS
from lexiloom.plans.common import PostScope, read_lexicons, read_topic_posts
from lexiloom.sources.inputs import read_input


def topic_lexicon_comparison(
    spark: SparkSession, data_dir: str, **scope: Unpack[PostScope]
) -> DataFrame:
    """Compare the sentiment scores and token coverage of the three lexicons for each topic."""
    posts = read_topic_posts(spark, data_dir, **scope)
    scores = score_by_method(posts, read_lexicons(spark, data_dir), ["topic"])
    coverage = F.coalesce(F.try_divide("matched", "tokens"), F.lit(0.0)).alias(
        "coverage"
    )
    return scores.select(
        "topic", "method", "matched", coverage, "positive", "negative", "sentiment"
    )


def topic_polarity_words(
    spark: SparkSession, data_dir: str, *, top: int = 10, **scope: Unpack[PostScope]
) -> DataFrame:
    """Count and rank all positive and negative words per topic, and assign a plot order to the top-ranked words."""
    tokens = tokenize(read_topic_posts(spark, data_dir, **scope))
    return rank_sentiment_words(
        count_matches(tokens, read_input(spark, data_dir, "bing"), ["topic"]),
        top,
        ["topic"],
    )


def topic_comparison_cloud(
    spark: SparkSession, data_dir: str, *, top: int = 100, **scope: Unpack[PostScope]
) -> DataFrame:
    """Weight the words most distinctive of a polarity in each topic, using labels on which Bing and NRC agree."""
    shared_lexicon = read_input(spark, data_dir, "bing").intersect(
        read_input(spark, data_dir, "nrc")
    )
    matches = count_matches(
        tokenize(read_topic_posts(spark, data_dir, **scope)), shared_lexicon, ["topic"]
    )
    return get_distinctive_words(matches, top, ["topic"])


def topic_word_contribution(
    spark: SparkSession, data_dir: str, *, top: int = 20, **scope: Unpack[PostScope]
) -> DataFrame:
    """Return the words with the largest absolute contribution to each topic's AFINN score."""
    tokens = tokenize(read_topic_posts(spark, data_dir, **scope))
    matches = count_matches(tokens, read_input(spark, data_dir, "afinn"), ["topic"])
    return get_top_contributions(
        matches.select("topic", "word", "n", "value"), top, "word", ["topic"]
    )


def topic_emotion_profile(
    spark: SparkSession, data_dir: str, **scope: Unpack[PostScope]
) -> DataFrame:
    """Return the match count, matching post count and share of matches for the eight NRC emotions in each topic."""
    weights = label_weights(read_input(spark, data_dir, "nrc"), EMOTIONS)
    post_scores = score_groups(
        read_topic_posts(spark, data_dir, **scope), weights, ["topic", "id"]
    )
    emotion_aggs = [
        F.struct(
            F.lit(name).alias("emotion"),
            F.sum(name).alias("n"),
            F.count_if(F.col(name) > 0).alias("posts"),
        )
        for name in EMOTIONS
    ]
    profile = (
        post_scores.groupBy("topic")
        .agg(F.array(*emotion_aggs).alias("tallies"))
        .select("topic", F.inline("tallies"))
    )
    return profile.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("topic")))
    )


def topic_sentiment_timeline(
    spark: SparkSession, data_dir: str, **scope: Unpack[PostScope]
) -> DataFrame:
    """Compute each topic's daily (UTC) sentiment score and its 7-day rolling mean per post."""
    posts = read_topic_posts(spark, data_dir, **scope).withColumn(
        "day", utc_day("created")
    )
    daily_scores = score_groups(
        posts, read_input(spark, data_dir, "afinn"), ["topic", "day"]
    )
    window_7d = (
        Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_scores.select(
        "topic",
        "day",
        F.col("texts").alias("posts"),
        F.col("value").alias("sentiment"),
        (F.sum("value").over(window_7d) / F.sum("texts").over(window_7d)).alias(
            "mean_7d"
        ),
    )


def topic_negated_words(
    spark: SparkSession,
    data_dir: str,
    *,
    negators: Sequence[str] = NEGATORS,
    **scope: Unpack[PostScope],
) -> DataFrame:
    """Count the AFINN words that follow a negator in each topic, with their contribution to the unadjusted score."""
    bigrams = ngrams(read_topic_posts(spark, data_dir, **scope), 2)
    counts = count_negated(
        bigrams, read_input(spark, data_dir, "afinn"), negators, ["topic"]
    )
    return counts.withColumn("contribution", F.col("n") * F.col("value"))


def topic_word_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    min_posts: int = 10,
    custom_stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
    **scope: Unpack[PostScope],
) -> DataFrame:
    """Compute the mean sentiment score of the posts containing each word, per topic.

    Only includes words that appear in at least ``min_posts`` of the topic's posts, excluding stop words and words
    with their own AFINN score.
    """
    unscored_words = F.collect_set(F.when(F.col("value").isNull(), F.col("word")))
    mentions = (
        tokenize(read_topic_posts(spark, data_dir, **scope))
        .join(read_input(spark, data_dir, "afinn"), "word", "left")
        .groupBy("topic", "id")
        .agg(total("value").alias("score"), unscored_words.alias("words"))
        .select("topic", "score", F.explode("words").alias("word"))
    )
    filtered_mentions = drop_stop_words(
        mentions, read_input(spark, data_dir, "stop_words"), extra=custom_stop_words
    )
    summary = filtered_mentions.groupBy("topic", "word").agg(
        F.count("*").alias("posts"), F.avg("score").alias("mean_score")
    )
    return summary.filter(F.col("posts") >= min_posts)
