"""Ingest raw deliveries and maintain an archive with the latest version of each post."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.operators.ranking import get_latest_records
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize
from lexiloom.sources.quarantine import filter_valid_rows, rejected
from lexiloom.sources.statuses import DELIVERY_COLUMNS, RECENCY_COLUMNS, parse_statuses
from lexiloom.sources.tables import KeyedTable


def rejected_deliveries(output: Location) -> KeyedTable:
    """Return the quarantine table under ``output``. It is keyed by ``delivery_id``, so replays are deduplicated."""
    return KeyedTable(output / "rejected_deliveries", ["delivery_id"], ["pulled_at"])


@contextmanager
def parsed_once(feed: DataFrame) -> Iterator[DataFrame]:
    """Yield ``parse_statuses(feed)``, cached for the duration of the block so that no payload is parsed twice."""
    parsed = parse_statuses(feed).persist()
    try:
        yield parsed
    finally:
        parsed.unpersist()


@contextmanager
def admit_deliveries(
    feed: DataFrame, quarantine: Callable[[DataFrame], object]
) -> Iterator[DataFrame]:
    """Pass invalid deliveries to ``quarantine`` and yield the valid ones as flattened posts."""
    with parsed_once(feed) as parsed:
        quarantine(rejected(parsed, DELIVERY_COLUMNS))
        yield filter_valid_rows(parsed).drop("payload")


class PostArchive(KeyedTable):
    """A table with one row per post id. ``action`` records each row's change type: kept, inserted or updated."""

    def __init__(self, location: Location):
        super().__init__(location, ["id"], RECENCY_COLUMNS)

    def seed(self, posts: DataFrame) -> None:
        """Initialize the archive from posts with unique ids. Their delivery id is null, so any delivery wins a tie."""
        self.replace(
            posts.withColumns(
                {"delivery_id": F.lit(None).cast("bigint"), "action": F.lit("kept")}
            )
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert new or more recent deliveries, reading only the archive's id and version columns."""
        archived = self.read()
        if "action" not in archived.columns:
            raise ValueError(
                f"{self.location.uri} was not seeded as an archive; give the stream its own folder"
            )
        stored_versions = archived.select(
            "id", F.struct(*RECENCY_COLUMNS).alias("stored")
        )
        is_new = F.col("stored").isNull()
        changes = materialize(
            get_latest_records(deliveries, ["id"], RECENCY_COLUMNS)
            .join(stored_versions, "id", "left")
            .filter(is_new | (F.struct(*RECENCY_COLUMNS) > F.col("stored")))
            .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
            .drop("stored")
        )
        if not changes.isEmpty():
            self.upsert(changes)
