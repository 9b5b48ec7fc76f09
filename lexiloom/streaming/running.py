"""Helpers for reading file streams and running streaming queries with a durable checkpoint."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.session import ROCKSDB_STATE_CONF, configured
from lexiloom.sources.inputs import get_declared_schema, require_columns

# Limiting the batch size also limits how many duplicates of one post a single task can receive.
_BATCH_BYTES_PER_CORE = 128 << 20


def read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Stream ``columns`` (default: all) from ``<table_name>.parquet``, splitting any backlog into micro-batches."""
    location = Location(spark, str(data_dir)) / f"{table_name}.parquet"
    schema = get_declared_schema(table_name, *columns)
    require_columns(location, schema.names)
    # The file source requires a directory or a glob, so convert a single-file path to a glob.
    path = (
        re.sub(r"(\w)$", r"[\1]", location.uri) if location.is_file() else location.uri
    )
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def run(
    writer: DataStreamWriter,
    table: Location,
    every: str | None,
    arguments: Mapping[str, object],
) -> StreamingQuery:
    """Process all new input and stop, or keep running if ``every`` sets a trigger interval (e.g. '1 minute').

    The checkpoint is stored inside the table directory, so the two are always moved or dropped together. State is
    stored in RocksDB unless the session configures another state store. Input is never reprocessed, so restarting
    with different ``arguments`` raises an error. Returns the stopped query, which exposes its recent progress.
    """
    _record_or_validate_arguments(table, json.dumps(arguments, sort_keys=True))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with configured(table.spark, ROCKSDB_STATE_CONF):
        query = (
            writer.option("checkpointLocation", (table / "_checkpoint").uri)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def _record_or_validate_arguments(table: Location, arguments: str) -> None:
    arguments_file = table / "_arguments.json"
    if not arguments_file.exists():
        arguments_file.publish_text(arguments)
    elif (saved_arguments := arguments_file.read_text()) != arguments:
        raise ValueError(
            f"{table.uri} was started with {saved_arguments}; for {arguments}, use another output folder"
        )
