"""Streaming jobs for posts and raw statuses. Each returns its output table after processing all available input.

Each post is counted once, no matter how late or how often it arrives. That rules out a watermark, so the state store
keeps every id it has seen, on disk in RocksDB. Results do not depend on batch boundaries or restarts, and restarting
with a different scope raises an error.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.text import letters
from lexiloom.functions.times import utc_hour
from lexiloom.operators.sentiment import polarity_weights, score_groups
from lexiloom.operators.tokens import count_by
from lexiloom.operators.topics import (
    BASELINE,
    CUSTOM_STOP_WORDS,
    HASHTAGS,
    SINCE,
    clean_words,
    get_topic_names,
    topic_posts,
    with_topic_share,
)
from lexiloom.plans.common import StopWordScope, PostScope
from lexiloom.plans.studies import community_study
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.archive import admit_deliveries, rejected_deliveries
from lexiloom.sources.formats import read_files
from lexiloom.sources.inputs import read_input
from lexiloom.sources.statuses import RECENCY_COLUMNS, parse_statuses
from lexiloom.sources.tables import KeyedTable
from lexiloom.streaming.running import read_input_stream, run


def stream_tidy_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Append the cleaned tokens of new hashtag posts to ``arrived_words``, a Parquet table partitioned by topic."""
    table_location = resolve_output_location(spark, output_dir) / "arrived_words"
    tokens_df = _read_words_stream(spark, data_dir, **scope)
    writer = (
        tokens_df.writeStream.format("parquet")
        .option("path", table_location.uri)
        .partitionBy("topic")
    )
    run(writer, table_location, every, normalize_scope(scope))
    return read_files(spark, [table_location.uri], "parquet", tokens_df.schema)


def stream_community_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Update ``arrived_words`` with new posts, then run ``community_study`` on that table instead of the raw posts."""
    output_location = resolve_output_location(spark, output_dir)
    scope["hashtags"] = [*get_topic_names(scope.get("hashtags", HASHTAGS)), baseline]
    stream_tidy_posts(spark, data_dir, output_location.uri, **scope)
    words_uri = (output_location / "arrived_words").uri
    return community_study(
        spark,
        data_dir,
        output_location.uri,
        baseline=baseline,
        stored_words=words_uri,
        **scope,
    )


def stream_topic_word_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Maintain per-topic word counts in ``topic_word_counts`` and return them with their proportions.

    Proportions are computed at read time, because a single new word would change all of them for its topic.
    """
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "topic_word_counts",
        ["topic", "word"],
        ["n"],
    )
    tokens_df = _read_words_stream(spark, data_dir, **scope)
    counts_df = count_by(tokens_df.withColumn("word", letters("word")), "topic", "word")
    return with_topic_share(
        _upsert_running_totals(table, counts_df, every, scope), "proportion"
    )


def stream_sentiment_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    **scope: Unpack[PostScope],
) -> DataFrame:
    """Maintain hourly post counts and polarity per hashtag in ``sentiment_hours``; late posts update past windows."""
    keys = ["topic", "window_start"]
    table = KeyedTable(
        resolve_output_location(spark, output_dir) / "sentiment_hours", keys, ["posts"]
    )
    posts_df = _read_posts_stream(spark, data_dir, **scope).withColumn(
        "window_start", utc_hour("created")
    )
    hourly_scores_df = score_groups(
        posts_df, polarity_weights(read_input(spark, data_dir, "bing")), keys
    )
    report_df = hourly_scores_df.select(
        *keys, F.col("texts").alias("posts"), "positive", "negative", "sentiment"
    )
    return _upsert_running_totals(table, report_df, every, scope)


def stream_post_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each post into ``posts`` from a stream of raw statuses.

    Invalid deliveries go to ``rejected_deliveries``. The stream is stateless: the table resolves version
    conflicts, so a late or duplicate delivery cannot overwrite a newer one.
    """
    output_location = resolve_output_location(spark, output_dir)
    table = KeyedTable(output_location / "posts", ["id"], RECENCY_COLUMNS)
    # Repartition to parallelize parsing: a batch is often a single file, and parsing costs far more than the shuffle.
    feed_df = read_input_stream(spark, data_dir, "status_feed").repartition(
        spark.sparkContext.defaultParallelism, "delivery_id"
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with admit_deliveries(
            batch_df, rejected_deliveries(output_location).upsert
        ) as valid_df:
            table.upsert(valid_df)

    run(feed_df.writeStream.foreachBatch(write_batch), table.location, every, {})
    return _read_or_empty(table, like=parse_statuses(feed_df)).select(
        "id",
        "created",
        "text",
        "screen_name",
        "retweet_count",
        "favorite_count",
        "pulled_at",
        "delivery_id",
    )


def _read_posts_stream(
    spark: SparkSession, data_dir: str, **scope: Unpack[PostScope]
) -> DataFrame:
    return topic_posts(
        read_input_stream(spark, data_dir, "posts", "id", "created", "text"), **scope
    )


def _read_words_stream(
    spark: SparkSession, data_dir: str, **scope: Unpack[StopWordScope]
) -> DataFrame:
    custom_stop_words = scope.pop("custom_stop_words", CUSTOM_STOP_WORDS)
    return clean_words(
        _read_posts_stream(spark, data_dir, **scope),
        read_input(spark, data_dir, "stop_words"),
        custom_stop_words,
    )


def normalize_scope(scope: StopWordScope) -> StopWordScope:
    """Return the scope in canonical form, so that equivalent scopes compare equal."""
    return {
        "hashtags": sorted(get_topic_names(scope.get("hashtags", HASHTAGS))),
        "since": scope.get("since", SINCE),
        "until": scope.get("until"),
        "custom_stop_words": sorted(
            set(scope.get("custom_stop_words", CUSTOM_STOP_WORDS))
        ),
    }


def _upsert_running_totals(
    table: KeyedTable, totals: DataFrame, every: str | None, scope: StopWordScope
) -> DataFrame:
    """Upsert the running totals updated by each micro-batch.

    The table uses a monotonically increasing count as its version column, so replaying a batch is idempotent.
    """
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run(writer, table.location, every, normalize_scope(scope))
    return _read_or_empty(table, like=totals)


def _read_or_empty(table: KeyedTable, like: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else like.sparkSession.createDataFrame([], like.schema)
    )
