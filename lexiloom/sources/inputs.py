"""Input tables and their declared schemas.

Each input is read from ``<data_dir>/<name>.parquet`` (a file or directory), falling back to the table that an
ingestion job wrote to ``<data_dir>/<name>``. Analysis jobs can therefore read the ingestion output directly.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexiloom.runtime.filesystem import Location
from lexiloom.sources.tables import Table

SCHEMAS = {
    "posts": (
        "id string, created timestamp, text string, screen_name string, is_retweet boolean, "
        "retweet_count bigint, favorite_count bigint, favorited boolean, retweeted boolean, "
        "truncated boolean, reply_to_sid string, reply_to_sn string, reply_to_uid string, "
        "status_source string, longitude double, latitude double, pulled_at timestamp"
    ),
    "status_feed": "delivery_id bigint, pulled_at timestamp, payload string",
    "book_lines": "book string, line_pos bigint, text string",
    "book_files": "file_id bigint, book string, received_at timestamp, content string",
    "documents": "doc_id bigint, text string",
    "car_specs": (
        "car_id bigint, model string, mpg double, cyl double, disp double, hp double, wt double, gear double"
    ),
    "stop_words": "word string, lexicon string",
    "afinn": "word string, value int",
    "bing": "word string, sentiment string",
    "nrc": "word string, sentiment string",
    "lexicon_files": "lexicon string, line_no bigint, line string",
}

# A stop word list does not need a lexicon name.
_OPTIONAL_COLUMNS = {("stop_words", "lexicon")}

_MIN_BYTES_PER_TASK = 128 << 10


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def resolve_input_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    base_dir = Location(spark, str(data_dir))
    parquet_path = base_dir / f"{name}.parquet"
    table_path = base_dir / name
    return (
        parquet_path
        if parquet_path.exists() or not Table(table_path).exists()
        else table_path
    )


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *columns: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the given ``columns`` of an input table (all by default) with their declared types.

    Missing ``optional`` columns are read as null; a missing required column raises ``InputError``.
    """
    location = resolve_input_location(spark, data_dir, name)
    schema = get_declared_schema(name, *columns)
    required = [
        column
        for column in schema.names
        if column not in optional and (name, column) not in _OPTIONAL_COLUMNS
    ]
    if _is_parquet_path(location):
        require_columns(location, required)
        return spark.read.schema(schema).parquet(location.uri)
    table_df = Table(location).read()
    _raise_on_missing_columns(location, required, table_df.columns)
    return table_df.to(schema)


def get_declared_schema(name: str, *columns: str) -> StructType:
    """Return the declared schema of an input table, restricted to ``columns`` if any are given."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if unknown := [column for column in columns if column not in schema.names]:
        raise InputError(f"{name} has no column {', '.join(unknown)}")
    return (
        StructType([schema[column] for column in dict.fromkeys(columns)])
        if columns
        else schema
    )


def read_stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from job output at ``path``, either a table or a streaming Parquet sink."""
    location = Location(spark, str(path))
    read_schema = StructType.fromDDL(schema)
    if Table(location).exists():
        return Table(location).read().select(*read_schema.names)
    # A streaming sink may contain uncommitted files, which only Spark's metadata log can identify.
    if not (location / "_spark_metadata").exists():
        require_columns(location, read_schema.names)
    return (
        spark.read.schema(read_schema).parquet(location.uri).select(*read_schema.names)
    )


def require_columns(location: Location, required: Collection[str]) -> None:
    """Fail fast with ``InputError`` if the Parquet files lack a column, which Spark would otherwise read as null."""
    if not location.exists():
        raise InputError(f"nothing at {location.uri}")
    if not set(required) <= set(location.sample_columns() or required):
        _raise_on_missing_columns(
            location,
            required,
            location.spark.read.parquet(location.uri, mergeSchema=True).columns,
        )


def _raise_on_missing_columns(
    location: Location, required: Collection[str], available: Collection[str]
) -> None:
    if missing := sorted(set(required) - {name.lower() for name in available}):
        raise InputError(f"{location.uri} has no column {', '.join(missing)}")


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *partition_cols: Column | str
) -> DataFrame:
    """Read a table whose rows are expensive to parse, repartitioning it if needed to use all cores."""
    return spread(
        read_input(spark, data_dir, name),
        resolve_input_location(spark, data_dir, name),
        *partition_cols,
    )


def spread(
    rows: DataFrame, location: Location, *partition_cols: Column | str
) -> DataFrame:
    """Repartition ``rows`` read from ``location`` if the source has too few splits to use all cores.

    A single file with fewer row groups than cores would leave some cores idle, so it is repartitioned,
    by ``partition_cols`` if given. Any other input keeps Spark's default partitioning.
    """
    if not location.is_file():
        return rows
    num_partitions = min(
        location.spark.sparkContext.defaultParallelism,
        location.size() // _MIN_BYTES_PER_TASK,
    )
    return (
        rows.repartition(num_partitions, *partition_cols)
        if num_partitions > 1 and location.row_groups() < num_partitions
        else rows
    )


def validate_inputs(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``InputError`` listing every missing table, missing column and type mismatch."""
    errors = []
    for name in names:
        location = resolve_input_location(spark, data_dir, name)
        if not location.exists():
            errors.append(f"{name}: nothing at {location.uri}")
            continue
        actual_types = dict(
            (
                spark.read.parquet(location.uri)
                if _is_parquet_path(location)
                else Table(location).read()
            ).dtypes
        )
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "no such column")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name}: expected {expected}, found {actual}"
                )
    if errors:
        raise InputError("; ".join(errors))


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, *names: str, **job_args: object
) -> str:
    """Return a fingerprint of the input files and job arguments, used to distinguish a rerun from a new run."""
    locations = [resolve_input_location(spark, data_dir, name) for name in names]
    signatures = [
        (
            location if _is_parquet_path(location) else Table(location).last_write()
        ).signature()
        for location in locations
    ]
    return " ".join(
        [*signatures, *(f"{key}={value}" for key, value in sorted(job_args.items()))]
    )


def _is_parquet_path(location: Location) -> bool:
    return location.uri.endswith(".parquet")
