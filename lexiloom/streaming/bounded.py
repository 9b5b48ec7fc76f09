"""Streaming post ingestion with bounded state: a post id is kept only while a duplicate could still be on time.

Lateness depends only on the row itself: the delay between its creation time and its pull time. The watermark only
controls state eviction. When files arrive in pull order, the streaming state alone is enough to deduplicate them.

Files can also arrive out of order, as in a backfill. Spark would silently drop their rows even though they were pulled
on time. These rows (*stragglers*) are instead deduplicated against the stored posts in the same time range, so the
output tables do not depend on arrival order, batch boundaries or restarts.
"""

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.times import utc_day
from lexiloom.operators.joins import union_tagged
from lexiloom.operators.topics import clean_words, with_topics
from lexiloom.plans.common import StopWordScope
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, resolve_output_location, release
from lexiloom.sources.inputs import read_input
from lexiloom.sources.tables import AppendOnlyTable
from lexiloom.streaming.posts import normalize_scope
from lexiloom.streaming.running import read_input_stream, run

_COLUMNS = ("id", "created", "pulled_at", "text")
_MICROS_PER_SECOND = 1_000_000


def stream_bounded_pull(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_hours: int = 168,
    every: str | None = None,
    files_per_batch: int = 0,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Store the cleaned tokens of on-time posts using bounded state, and return daily ingestion counts.

    A row is late if it was pulled more than ``delay_hours`` after it was created. Appends to ``on_time_posts``, to
    ``on_time_words``, which analysis jobs accept as ``stored_words``, and to the quarantine table ``late_posts``, which
    is not deduplicated. Returns ``posts``, ``tokens``, distinct ``words`` and ``late_rows`` per topic and UTC pull date.
    """
    scope = normalize_scope(scope)
    stop_words = read_input(spark, data_dir, "stop_words")
    pipeline = BoundedPull(
        resolve_output_location(spark, output_dir), delay_hours, stop_words, scope
    )
    posts_df = read_input_stream(
        spark, data_dir, "posts", *_COLUMNS, files_per_batch=files_per_batch
    )
    writer = pipeline.screen(posts_df).writeStream.foreachBatch(pipeline.store)
    run(writer, pipeline.posts.location, every, {**scope, "delay_hours": delay_hours})
    return pipeline.daily_account()


class BoundedPull:
    """Defines the streaming transformation, its ``foreachBatch`` sink and its three output tables."""

    def __init__(
        self,
        output_location: Location,
        delay_hours: int,
        stop_words: DataFrame,
        scope: StopWordScope,
    ):
        if delay_hours < 0:
            raise ValueError(f"the delay cannot be negative, got {delay_hours}")
        self.posts = AppendOnlyTable(output_location / "on_time_posts")
        self.words = AppendOnlyTable(output_location / "on_time_words")
        self.late = AppendOnlyTable(output_location / "late_posts")
        self._delay_hours = delay_hours
        self._stop_words = stop_words
        self._scope = scope
        # Add one second because Spark also drops rows exactly at the watermark, which still count as on time here.
        self._memory_seconds = 3600 * delay_hours + 1

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return all rows matching a topic, plus a copy flagged ``first`` of each on-time post not yet in the state."""
        tagged_df = with_topics(
            rows, self._scope["hashtags"], self._scope["since"], self._scope["until"]
        )
        # Cap the event time at the pull time so a future-dated post cannot push the watermark into the future.
        events_df = tagged_df.withColumn("event_time", F.least("created", "pulled_at"))
        watermarked_df = events_df.filter(~self._is_late()).withWatermark(
            "event_time", f"{self._memory_seconds} seconds"
        )
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(["id"])
        return deduped_df.withColumn("first", F.lit(True)).unionByName(
            events_df.withColumn("first", F.lit(False))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the tables. Posts are written last, so a retried batch sees the same stored posts.

        The maximum event time so far is committed with them, so the next batch knows what Spark may have evicted.
        """
        prev_max_event_time = self.posts.made_from()
        routed_df = materialize(self._routed(batch_df, prev_max_event_time))
        route = F.col("route")
        created_micros = F.unix_micros("created")
        max_event_time, late_count, *straggler_range = routed_df.agg(
            F.unix_micros(F.max("event_time")),
            F.count_if(route == "late"),
            *(
                agg_fn(F.when(route == "straggler", created_micros))
                for agg_fn in (F.min, F.max)
            ),
        ).first()

        def filter_by_route(route_name: str) -> DataFrame:
            return routed_df.filter(route == route_name).select(*_COLUMNS, "topics")

        if late_count or not self.late.exists():
            reason = F.lit(f"pulled over {self._delay_hours} hours after its creation")
            self.late.append(
                filter_by_route("late").withColumn("reason", reason), batch_id
            )
        if max_event_time is not None:
            new_posts_df = filter_by_route("new")
            if None not in straggler_range:
                new_posts_df = new_posts_df.unionByName(
                    self._not_yet_stored(filter_by_route("straggler"), *straggler_range)
                )
            topic_posts_df = new_posts_df.select(
                F.explode("topics").alias("topic"), *_COLUMNS
            )
            self.words.append(
                clean_words(
                    topic_posts_df, self._stop_words, self._scope["custom_stop_words"]
                ),
                batch_id,
            )
            self.posts.append(
                new_posts_df,
                batch_id,
                made_from=str(
                    max(max_event_time, int(prev_max_event_time or max_event_time))
                ),
            )
        release(routed_df)

    def daily_account(self) -> DataFrame:
        """Return post, token, distinct word and late row counts per topic and UTC pull date."""
        spark = self.posts.location.spark
        pull_columns = (F.explode("topics").alias("topic"), "pulled_at")
        dfs_by_kind = {
            "none": spark.createDataFrame(
                [], "topic string, pulled_at timestamp, word string"
            ).limit(0)
        }
        for kind, table in {
            "post": self.posts,
            "late": self.late,
            "word": self.words,
        }.items():
            if table.exists():
                dfs_by_kind[kind] = table.read().select(
                    *(
                        ("topic", "pulled_at", "word")
                        if kind == "word"
                        else pull_columns
                    )
                )
        by_day = union_tagged(dfs_by_kind, "kind").groupBy(
            "topic", utc_day("pulled_at").alias("day")
        )
        return by_day.agg(
            F.count_if(F.col("kind") == "post").alias("posts"),
            F.count("word").alias("tokens"),
            F.count_distinct("word").alias("words"),
            F.count_if(F.col("kind") == "late").alias("late_rows"),
        )

    def _is_late(self) -> Column:
        delay_micros = F.unix_micros("pulled_at") - F.unix_micros("created")
        return F.coalesce(
            delay_micros > 3600 * self._delay_hours * _MICROS_PER_SECOND, F.lit(False)
        )

    def _routed(self, batch_df: DataFrame, max_event_time: str | None) -> DataFrame:
        """Add a ``route`` column: late, new or straggler. All other rows get a null route and null text."""
        watermark_micros = (
            int(max_event_time) - self._memory_seconds * _MICROS_PER_SECOND
            if max_event_time
            else -(2**63)
        )
        is_within_watermark = F.unix_micros("event_time") > watermark_micros
        route = (
            F.when(self._is_late(), "late")
            .when(is_within_watermark & F.col("first"), "new")
            .when(~is_within_watermark & ~F.col("first"), "straggler")
        )
        return batch_df.withColumns(
            {"route": route, "text": F.when(route.isNotNull(), F.col("text"))}
        )

    def _not_yet_stored(
        self, stragglers_df: DataFrame, start_micros: int, end_micros: int
    ) -> DataFrame:
        """Deduplicate stragglers by id and drop those already stored, skipping files outside their time range."""
        in_range = F.col("created").between(
            F.timestamp_micros(F.lit(start_micros)),
            F.timestamp_micros(F.lit(end_micros)),
        )
        earliest_df = stragglers_df.groupBy("id").agg(
            F.min_by(F.struct("*"), F.struct("pulled_at")).alias("row")
        )
        return earliest_df.join(
            self.posts.read(in_range).select("id"), "id", "left_anti"
        ).select("row.*")
