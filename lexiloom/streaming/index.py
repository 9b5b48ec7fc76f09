"""Incrementally update the search index from a stream of raw statuses."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.operators.topics import SINCE
from lexiloom.plans.search import get_or_create_index
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.archive import admit_deliveries, rejected_deliveries
from lexiloom.sources.post_index import BUCKETS
from lexiloom.streaming.running import read_input_stream, run


def stream_post_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: str = SINCE,
    buckets: int = BUCKETS,
    every: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Index incoming statuses in ``post_index`` and return its entries dated ``since`` or later.

    The first run indexes ``posts``. After that only new ``status_feed`` files are read, and invalid records go to
    ``rejected_deliveries``. The stream is stateless: the index resolves version conflicts, so late, duplicate and
    replayed deliveries have no effect. Concurrent searches are safe and only see fully committed batches.
    """
    output_location = resolve_output_location(spark, output_dir)
    index = get_or_create_index(output_location, data_dir, buckets)
    feed_df = read_input_stream(
        spark, data_dir, "status_feed", files_per_batch=files_per_batch
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with admit_deliveries(
            batch_df, rejected_deliveries(output_location).upsert
        ) as valid_df:
            index.apply(valid_df)

    repartitioned_df = feed_df.repartition(
        spark.sparkContext.defaultParallelism, "delivery_id"
    )
    run(
        repartitioned_df.writeStream.foreachBatch(write_batch),
        index.location,
        every,
        {},
    )
    return index.entries(since=since)
