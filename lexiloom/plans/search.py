"""Jobs that search the post archive using a persisted index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexiloom.operators.topics import HASHTAGS, SINCE
from lexiloom.plans.common import read_archive, read_feed
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.archive import admit_deliveries, rejected_deliveries
from lexiloom.sources.post_index import BUCKETS, PostIndex, rank_by_recency


def indexed_post_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hashtags: Sequence[str] = (),
    since: str = SINCE,
    until: str | None = None,
    limit: int | None = None,
    buckets: int = BUCKETS,
    stored_index: str | None = None,
) -> DataFrame:
    """Search an incrementally updated index by hashtag (all hashtags by default), ranking posts newest first.

    The first run builds ``post_index`` from ``posts``, partitioning hashtags into ``buckets`` directories. Every run
    then applies ``status_feed`` to the index and quarantines invalid records in ``rejected_deliveries``. Updates are
    idempotent. If ``stored_index`` is the path of an existing ``post_index``, only that index is read and nothing is
    written.
    """
    index = _prepare_search_index(spark, data_dir, output_dir, buckets, stored_index)
    return index.search(hashtags, since, until, limit)


def compound_post_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    since: str = SINCE,
    until: str | None = None,
    limit: int | None = None,
    buckets: int = BUCKETS,
    stored_index: str | None = None,
) -> DataFrame:
    """Return posts matching the ``all_of``, ``any_of`` and ``none_of`` hashtag filters, ranked newest first.

    If ``all_of`` and ``any_of`` are both empty, ``any_of`` defaults to ``HASHTAGS``. Returns one row per post, with
    its matched ``hashtags`` and its ``rank``. The index is updated, or only read, as in ``indexed_post_search``.
    """
    index = _prepare_search_index(spark, data_dir, output_dir, buckets, stored_index)
    return rank_by_recency(
        index.matching(
            all_of, any_of if all_of or any_of else HASHTAGS, none_of, since, until
        ),
        limit,
    )


def get_or_create_index(
    output_location: Location, data_dir: str, buckets: int = BUCKETS
) -> PostIndex:
    """Return the ``post_index`` in the output directory, building it from ``posts`` if it does not exist."""
    index = PostIndex(output_location / "post_index")
    if not index.exists():
        index.build(read_archive(output_location.spark, data_dir, "pulled_at"), buckets)
    return index


def _prepare_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    buckets: int,
    stored_index: str | None,
) -> PostIndex:
    if stored_index:
        return PostIndex(Location(spark, str(stored_index)))
    output_location = resolve_output_location(spark, output_dir)
    index = get_or_create_index(output_location, data_dir, buckets)
    with admit_deliveries(
        read_feed(spark, data_dir), rejected_deliveries(output_location).upsert
    ) as valid_records:
        index.apply(valid_records)
    return index
