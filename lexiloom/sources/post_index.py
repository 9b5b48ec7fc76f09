"""A persistent inverted index for searching posts by hashtag and date without scanning their text.

Entries are partitioned by hashtag ``bucket`` and ``year``, and sorted by hashtag and time within each file. Searches
therefore benefit from partition pruning and from data skipping based on Parquet statistics. A popular hashtag can
span multiple files.

A separate partition holds each post's current version. An update compares new deliveries against it and writes only
the added and deleted entries. Entries and versions share one table, so updates are atomic.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.text import hashtags_in
from lexiloom.functions.times import utc_day
from lexiloom.operators.joins import alias_columns
from lexiloom.operators.ranking import get_latest_records, with_row_number, get_top_k
from lexiloom.operators.topics import SINCE, in_period, get_topic_names
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, release
from lexiloom.sources.statuses import RECENCY_COLUMNS
from lexiloom.sources.tables import KeyedTable

BUCKETS = 16

_KEYS = ("bucket", "year", "hashtag", "created", "id")
# Reserved bucket for rows that hold post versions rather than index entries.
_VERSIONS_BUCKET = -1


class PostIndex(KeyedTable):
    """Index of (``hashtag``, ``created``, ``id``) entries. Tombstones (``live`` = false) remain until compaction."""

    def __init__(self, location: Location, max_changes: int = 8):
        super().__init__(
            location, _KEYS, RECENCY_COLUMNS, max_changes, partition_by=_KEYS[:2]
        )

    def build(self, posts: DataFrame, buckets: int = BUCKETS) -> None:
        """Rebuild the index from archived posts. They have no delivery id, so any delivery takes precedence on ties."""
        if buckets < 1:
            raise ValueError(f"an index needs at least one bucket, got {buckets}")
        versions = materialize(
            _versions(posts.withColumn("delivery_id", F.lit(None).cast("bigint")))
        )
        initial_versions = versions.withColumn(
            "replaced", F.lit(None).cast(versions.schema["version"].dataType)
        )
        self.replace(
            _build_index_changes(initial_versions, buckets), made_from=str(buckets)
        )
        release(versions)

    def apply(self, deliveries: DataFrame) -> None:
        """Index deliveries of new posts and newer versions of indexed posts. Skip the write if there are none."""
        version_rows = self.read(F.col("bucket") == _VERSIONS_BUCKET)
        existing = version_rows.select(
            "id",
            F.struct(*RECENCY_COLUMNS).alias("indexed"),
            F.col("version").alias("replaced"),
        )
        is_newer = F.col("indexed").isNull() | (
            F.struct(*RECENCY_COLUMNS) > F.col("indexed")
        )
        updates = materialize(
            _versions(deliveries).join(existing, "id", "left").filter(is_newer)
        )
        if not updates.isEmpty():
            self.upsert(_build_index_changes(updates, self._bucket_count()))
        release(updates)

    def entries(
        self, hashtags: Sequence[str] = (), since: str = SINCE, until: str | None = None
    ) -> DataFrame:
        """Return the ``hashtag``, ``id`` and ``created`` of entries in a date range, filtered by any ``hashtags``."""
        predicate = (F.col("bucket") != _VERSIONS_BUCKET) & (
            F.col("year") >= date.fromisoformat(since).year
        )
        if until:
            predicate &= (
                F.col("year") <= (date.fromisoformat(until) - timedelta(days=1)).year
            )
        if hashtags:
            names = get_topic_names(hashtags)
            buckets = self._bucket_count()
            predicate &= F.col("bucket").isin(
                *(_hashtag_bucket(F.lit(name), buckets) for name in names)
            )
            predicate &= F.col("hashtag").isin(names)
        return (
            self.read(predicate & in_period(since, until))
            .filter("live")
            .select("hashtag", "id", "created")
        )

    def search(
        self,
        hashtags: Sequence[str] = (),
        since: str = SINCE,
        until: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Return up to ``limit`` entries per hashtag with their ``rank``, newest first and with ties broken by id."""
        return rank_by_recency(self.entries(hashtags, since, until), limit, ["hashtag"])

    def matching(
        self,
        all_of: Sequence[str] = (),
        any_of: Sequence[str] = (),
        none_of: Sequence[str] = (),
        since: str = SINCE,
        until: str | None = None,
    ) -> DataFrame:
        """Return the ``id`` and ``created`` of posts that match all three hashtag filters. Empty filters are ignored.

        The ``hashtags`` column lists each post's matching hashtags, sorted. Only entries for the queried hashtags are
        read. They are grouped by post in a single shuffle, with group size bounded by the number of queried hashtags.
        """
        required, optional, excluded = (
            get_topic_names(names) if names else []
            for names in (all_of, any_of, none_of)
        )
        if not required and not optional:
            raise ValueError(
                "a search needs a hashtag in all_of or any_of: posts without hashtags are not indexed"
            )
        entries = self.entries([*required, *optional, *excluded], since, until)
        posts = entries.groupBy("id", "created").agg(
            F.sort_array(F.collect_set("hashtag")).alias("hashtags")
        )

        def count_matches(names: list[str]) -> Column:
            return F.size(
                F.array_intersect("hashtags", F.lit(names).cast("array<string>"))
            )

        is_match = (count_matches(required) == len(required)) & (
            count_matches(optional) >= min(len(optional), 1)
        )
        return posts.filter(is_match & (count_matches(excluded) == 0))

    def replace(self, rows: DataFrame, made_from: str | None = None) -> DataFrame:
        return super().replace(rows.filter("live"), made_from)

    def _write_files(self, rows: DataFrame, directory: Location) -> None:
        super()._write_files(
            rows.repartitionByRange(*_KEYS).sortWithinPartitions(*_KEYS), directory
        )

    def _bucket_count(self) -> int:
        return int(self._required_manifest().made_from)


def rank_by_recency(
    posts: DataFrame, limit: int | None, per: Sequence[str] = ()
) -> DataFrame:
    """Add a per-group ``rank``, newest first and with ties broken by id. Keep the top ``limit`` posts if it is set."""
    order = [F.desc("created"), "id"]
    if limit is None:
        return with_row_number(posts, "rank", order, per)
    return get_top_k(posts, limit, order, per).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def _versions(posts: DataFrame) -> DataFrame:
    """Return the latest ``version`` of each post, projected to the indexed fields to avoid shuffling the text."""
    version = F.struct("created", hashtags_in("text").alias("hashtags"))
    return get_latest_records(
        posts.select("id", *RECENCY_COLUMNS, version.alias("version")),
        ["id"],
        RECENCY_COLUMNS,
    )


def _build_index_changes(updates: DataFrame, buckets: int) -> DataFrame:
    """Build the rows to upsert by diffing each post's new ``version`` against its ``replaced`` version, if any."""

    def diff_entries(left: Column, right: Column, live: bool) -> DataFrame:
        left_only_hashtags = F.array_except(left["hashtags"], right["hashtags"])
        hashtags = F.when(
            left["created"] == right["created"], left_only_hashtags
        ).otherwise(left["hashtags"])
        columns = {
            "created": left["created"],
            "hashtag": F.explode(hashtags),
            "live": F.lit(live),
        }
        exploded = updates.select("id", *RECENCY_COLUMNS, *alias_columns(columns))
        return exploded.withColumns(
            {
                "bucket": _hashtag_bucket(F.col("hashtag"), buckets),
                "year": F.year(utc_day("created")),
            }
        )

    new, old = F.col("version"), F.col("replaced")
    entries = diff_entries(new, old, live=True).union(
        diff_entries(old, new, live=False)
    )
    version_columns = {
        "bucket": F.lit(_VERSIONS_BUCKET),
        "year": F.lit(0),
        "live": F.lit(True),
    }
    return entries.unionByName(
        updates.select(
            "id", *RECENCY_COLUMNS, "version", *alias_columns(version_columns)
        ),
        allowMissingColumns=True,
    )


def _hashtag_bucket(hashtag: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(hashtag), F.lit(buckets)).cast("int")
