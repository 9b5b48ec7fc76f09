"""Read whole text files and split them into numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.operators.ranking import get_latest_records
from lexiloom.sources.quarantine import filter_valid_rows

# Among files with the same title, the latest edition has the highest values in these columns.
EDITION_ORDER = ("received_at", "file_id")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 files into the ``book_files`` schema, using each file name as the book title."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.regexp_replace(file_name, r"\.txt\z", "").alias("book"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("content"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Strip any byte order mark and set a rejection ``reason`` on files with no title or content."""
    stripped = files.withColumn("content", F.regexp_replace("content", r"\A\uFEFF", ""))
    reason = (
        F.when(F.col("book").isNull(), "missing title")
        .when(F.col("content").isNull(), "missing content")
        .when(F.col("content") == "", "empty content")
    )
    return stripped.withColumn("reason", reason)


def get_latest_editions(validated_files: DataFrame) -> DataFrame:
    """Return the latest valid file for each title from the output of ``validate_files``."""
    return get_latest_records(
        filter_valid_rows(validated_files), ["book"], EDITION_ORDER
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, numbered from 1. Splits on CRLF, LF and CR; a trailing newline adds no empty line."""
    normalized = F.regexp_replace("content", r"\r\n?", "\n")
    lines = F.split(F.regexp_replace(normalized, r"\n\z", ""), "\n")
    numbered = files.select(
        "book", "file_id", F.posexplode(lines).alias("offset", "text")
    )
    return numbered.select(
        "book",
        (F.col("offset").cast("bigint") + 1).alias("linenumber"),
        "file_id",
        "text",
    )
