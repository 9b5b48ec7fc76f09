"""Assign posts to hashtag communities ("topics"). Post selection and cleaning also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.text import HASHTAG_PATTERN, hashtags_in
from lexiloom.functions.times import utc_midnight
from lexiloom.operators.ranking import get_top_k
from lexiloom.operators.tokens import drop_stop_words, tokenize

# Default scope: posts about plant-based food, with the #plantbased community as the baseline.
HASHTAGS = ("plantbased", "vegetarian", "protein")
BASELINE = "plantbased"
SINCE = "2015-01-01"

# Noise tokens produced by tokenizing links, repost markers, HTML entities and abbreviations.
CUSTOM_STOP_WORDS = tuple(
    "a aber al amp b c d el f g h http https i it m n o q rt t t.co th u w".split()
)


def topic_name(hashtag: str) -> str:
    """Normalize a hashtag to its topic name, e.g. '#PlantBased' to 'plantbased'."""
    return hashtag.removeprefix("#").lower()


def get_topic_names(hashtags: Sequence[str]) -> list[str]:
    """Return the distinct topic names for ``hashtags``, preserving order."""
    if isinstance(hashtags, str) or not hashtags:
        raise ValueError(f"expected a list of hashtags, got {hashtags!r}")
    return list(dict.fromkeys(map(topic_name, hashtags)))


def unique_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id. Repeated loads create exact duplicates, which are combined map-side before the shuffle."""
    return _deduplicate(posts, ["id"])


def in_period(since: str = SINCE, until: str | None = None) -> Column:
    """Return a predicate for posts created from ``since`` (inclusive) to ``until`` (exclusive), both UTC dates."""
    is_on_or_after_start = F.col("created") >= utc_midnight(since)
    return (
        is_on_or_after_start & (F.col("created") < utc_midnight(until))
        if until
        else is_on_or_after_start
    )


def topic_posts(
    posts: DataFrame,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
) -> DataFrame:
    """Return one row per ``topic`` and post, including reposts. Matches whole hashtags, case-insensitively."""
    return _deduplicate(explode_topics(posts, hashtags, since, until), ["topic", "id"])


def explode_topics(
    posts: DataFrame,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
) -> DataFrame:
    """Like ``topic_posts``, but skips deduplication and its shuffle."""
    return posts.filter(in_period(since, until)).select(
        F.explode(_match_topics(hashtags)).alias("topic"), "*"
    )


def get_latest_posts(
    posts: DataFrame,
    limit: int,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` rows of ``topic_posts`` per topic, with their ``rank``. Ties are broken by id.

    A topic's ``limit``-th latest distinct timestamp is a lower bound for its results. Computing that cutoff first
    keeps nearly all post text out of the shuffle and lets the second scan skip older files.
    """
    timestamps = (
        explode_topics(posts, hashtags, since, until)
        .select("topic", "created")
        .distinct()
    )
    latest_timestamps = get_top_k(timestamps, limit, [F.desc("created")], ["topic"])
    # Safe to collect: there is only one cutoff per requested hashtag.
    cutoffs = dict(
        latest_timestamps.groupBy("topic")
        .agg(F.unix_micros(F.min("created")))
        .collect()
    )

    def is_created_since(micros: int) -> Column:
        return F.col("created") >= F.timestamp_micros(F.lit(micros))

    candidates = explode_topics(
        posts.filter(is_created_since(min(cutoffs.values(), default=0))),
        hashtags,
        since,
        until,
    )
    for topic, cutoff in cutoffs.items():
        candidates = candidates.filter(
            (F.col("topic") != topic) | is_created_since(cutoff)
        )
    return get_top_k(
        _deduplicate(candidates, ["topic", "id"]),
        limit,
        [F.desc("created"), "id"],
        ["topic"],
    )


def select_posts_in_scope(
    posts: DataFrame,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
) -> DataFrame:
    """Return one row per post that matches at least one topic, with an array of its ``topics``."""
    return unique_posts(with_topics(posts, hashtags, since, until))


def with_topics(
    posts: DataFrame,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
) -> DataFrame:
    """Like ``select_posts_in_scope``, but skips deduplication and its shuffle."""
    # Wrapping the array in a generator stops Catalyst from re-evaluating the hashtag match in the filter.
    tagged = posts.filter(in_period(since, until)).withColumn(
        "topics", F.explode(F.array(_match_topics(hashtags)))
    )
    return tagged.filter(F.size("topics") > 0)


def clean_words(
    posts: DataFrame,
    stop_words: DataFrame,
    custom_stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
) -> DataFrame:
    """Tokenize posts and drop standard and custom stop words. ``pos`` is the position before stop word removal."""
    return drop_stop_words(tokenize(posts), stop_words, extra=custom_stop_words)


def remove_hashtags(posts: DataFrame) -> DataFrame:
    """Lowercase the text and replace hashtags with spaces, so they cannot leak the topic label to a model."""
    return posts.withColumn(
        "text", F.regexp_replace(F.lower("text"), HASHTAG_PATTERN, " ")
    )


def with_topic_share(counts: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, each count ``n`` as a fraction of its topic's total."""
    totals = counts.groupBy("topic").agg(F.sum("n").alias("_total"))
    # Safe to broadcast: there is only one total per requested hashtag.
    joined = counts.join(F.broadcast(totals), "topic")
    return joined.select(
        *counts.columns, (F.col("n") / F.col("_total")).alias(output_col)
    )


def _deduplicate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key.

    Batch input uses an aggregation, because ``dropDuplicates`` would prevent plan branches from reusing any
    downstream shuffle.
    """
    agg_exprs = [F.first(name).alias(name) for name in rows.columns if name not in keys]
    if rows.isStreaming or not agg_exprs:
        return rows.dropDuplicates(keys)
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def _match_topics(hashtags: Sequence[str]) -> Column:
    return F.array_intersect(F.lit(get_topic_names(hashtags)), hashtags_in("text"))
