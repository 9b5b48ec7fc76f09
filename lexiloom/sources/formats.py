"""Reader and writer options that round-trip free text losslessly in each file format."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexiloom.runtime.filesystem import Location

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# RFC 4180 quoting. With default options, the parser would normalize line breaks inside values and treat NUL
# as an escape character.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS, "json": _TIMESTAMP_OPTIONS}

# CSV stores null as an empty field and an empty string as "". The reader distinguishes them only if
# ``nullValue`` is a non-empty sentinel, which must never occur in the data.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
}

FORMATS = tuple(_WRITE_OPTIONS)


def write_files(
    rows: DataFrame, uri: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` to a new directory, failing if it already exists."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    rows.write.save(
        uri, file_format, partitionBy=list(partition_by), **_WRITE_OPTIONS[file_format]
    )


def export_files(
    rows: DataFrame,
    parent: Location,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the contents of the plain directory ``parent/<format>`` with ``rows`` and return the data read back.

    Files are written to a sibling staging directory, which is renamed into place once complete. Nothing is deleted:
    any previous export is moved under ``parent/_superseded``, which readers ignore.
    """
    export_name = f"{file_format}-{uuid.uuid4().hex}"
    target_dir = parent / file_format
    staging_dir = parent / f"_draft-{export_name}"
    write_files(rows, staging_dir.uri, file_format, partition_by)
    if target_dir.exists():
        target_dir.move_to(parent / "_superseded" / export_name)
    staging_dir.move_to(target_dir)
    return read_files(rows.sparkSession, [target_dir.uri], file_format, rows.schema)


def read_files(
    spark: SparkSession, uris: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_files``, returning the columns in ``schema`` order."""
    rows = spark.read.load(
        list(uris), file_format, schema, **_READ_OPTIONS[file_format]
    )
    return rows.select(*schema.names)
