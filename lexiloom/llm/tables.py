"""Readers for the corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label), ``pages`` (page_id, url) and ``benchmark`` (item_id, text). Each may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.runtime.filesystem import Location
from lexiloom.sources.inputs import spread


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it across cores if it is a single file with few row groups."""
    location = Location(spark, str(data_dir)) / f"{name}.parquet"
    return spread(spark.read.parquet(location.uri), location)


def has_corpus_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (Location(spark, str(data_dir)) / f"{name}.parquet").exists()
