"""Input readers and preprocessing shared across jobs. Spark prunes any columns a job does not use."""

from collections.abc import Sequence
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.operators.ranking import get_latest_records
from lexiloom.operators.sentiment import AFINN, BING, NRC
from lexiloom.operators.tokens import count_by, count_words, drop_stop_words, tokenize
from lexiloom.operators.topics import (
    CUSTOM_STOP_WORDS,
    HASHTAGS,
    SINCE,
    clean_words,
    in_period,
    get_topic_names,
    topic_posts,
    unique_posts,
)
from lexiloom.runtime.parts import repartition_by_size
from lexiloom.sources.inputs import read_input, read_repartitioned, read_stored_table
from lexiloom.sources.quarantine import filter_valid_rows
from lexiloom.sources.statuses import RECENCY_COLUMNS, parse_statuses

_LEXICON_TABLES = {AFINN: "afinn", BING: "bing", NRC: "nrc"}
_STORED_WORDS_SCHEMA = (
    "topic string, id string, created timestamp, pos int, word string"
)


class PostScope(TypedDict, total=False):
    """Options that select posts with any of the ``hashtags``, from ``since`` (inclusive) to ``until`` (exclusive).

    Dates are in UTC. The defaults are ``HASHTAGS``, ``SINCE`` and no end date.
    """

    hashtags: Sequence[str]
    since: str
    until: str | None


class StopWordScope(PostScope, total=False):
    """Adds ``custom_stop_words``, a user-supplied list that overrides ``CUSTOM_STOP_WORDS``."""

    custom_stop_words: Sequence[str]


class WordScope(StopWordScope, total=False):
    """Adds ``stored_words``, the path to a ``tidy_posts`` or ``arrived_words`` table to read instead of posts.

    The other options are then applied as filters on that table.
    """

    stored_words: str | None


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "status_feed", "delivery_id")


def read_archive(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Read ``id``, ``created``, ``text`` and the ``extra`` columns from ``posts``, without deduplicating."""
    return read_input(spark, data_dir, "posts", "id", "created", *extra, "text")


def read_posts(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return unique_posts(read_archive(spark, data_dir, *extra))


def read_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(read_posts(spark, data_dir))


def read_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid feed record for each post that is not already in the archive."""
    valid_records = filter_valid_rows(parse_statuses(read_feed(spark, data_dir)))
    latest_records = get_latest_records(
        valid_records.select("id", "created", "screen_name", "text", *RECENCY_COLUMNS),
        ["id"],
        RECENCY_COLUMNS,
    )
    archived_ids = read_input(spark, data_dir, "posts", "id").distinct()
    return latest_records.join(archived_ids, "id", "left_anti").drop(*RECENCY_COLUMNS)


def read_topic_posts(
    spark: SparkSession, data_dir: str, *extra: str, **scope: Unpack[PostScope]
) -> DataFrame:
    return topic_posts(read_archive(spark, data_dir, *extra), **scope)


def read_topic_words(
    spark: SparkSession,
    data_dir: str,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
    custom_stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
    stored_words: str | None = None,
) -> DataFrame:
    """Return ``topic``, ``id``, ``created``, ``pos`` and ``word`` for each non-stop word in a ``WordScope``."""
    if stored_words:
        is_in_scope = F.col("topic").isin(get_topic_names(hashtags)) & ~F.col(
            "word"
        ).isin(*custom_stop_words)
        return read_stored_table(spark, stored_words, _STORED_WORDS_SCHEMA).filter(
            is_in_scope & in_period(since, until)
        )
    posts = read_topic_posts(
        spark, data_dir, hashtags=hashtags, since=since, until=until
    )
    return clean_words(
        posts, read_input(spark, data_dir, "stop_words"), custom_stop_words
    )


def read_topic_counts(
    spark: SparkSession, data_dir: str, **scope: Unpack[WordScope]
) -> DataFrame:
    """Return the count ``n`` of ``read_topic_words`` rows for each ``topic``, ``id`` and ``word``."""
    if stored_words := scope.pop("stored_words", None):
        tokens = read_topic_words(spark, data_dir, stored_words=stored_words, **scope)
        return count_by(
            repartition_by_size(tokens, tokens.count(), "id"), "topic", "id", "word"
        )
    custom_stop_words = scope.pop("custom_stop_words", CUSTOM_STOP_WORDS)
    counts = count_words(
        read_topic_posts(spark, data_dir, **scope).select("topic", "id", "text")
    )
    return drop_stop_words(
        counts, read_input(spark, data_dir, "stop_words"), extra=custom_stop_words
    )


def read_book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    # Adjacent lines share many words, so keeping them in one partition makes partial aggregation most effective.
    return tokenize(
        read_repartitioned(
            spark, data_dir, "book_lines", "book", F.shiftright("line_pos", 14)
        )
    )


def read_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(read_book_words(spark, data_dir), "book", "word")


def read_lexicons(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = (AFINN, BING, NRC)
) -> dict[str, DataFrame]:
    return {
        method: read_input(spark, data_dir, _LEXICON_TABLES[method])
        for method in methods
    }
