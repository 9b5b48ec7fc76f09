"""Builders for small test tables. They use Arrow to avoid triggering Spark jobs."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lexiloom.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(base_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Append one Parquet file to each named input table in ``base_dir``, and return that path as a ``data_dir``."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(base_dir)


def post(
    post_id: object, text: str | None, created: str = "2020-02-10", **columns: object
) -> dict:
    defaults = {"is_retweet": False, "pulled_at": at("2020-02-10")}
    return {
        "id": str(post_id),
        "text": text,
        "created": at(created),
        **defaults,
        **columns,
    }


def make_delivery(
    delivery_id: int, pulled_at: str, post_id: str, text: str | None, **fields: object
) -> tuple:
    status = {
        "id_str": post_id,
        "created_at": "Mon Feb 10 00:00:00 +0000 2020",
        "text": text,
        **fields,
    }
    return delivery_id, at(pulled_at), json.dumps(status)


def book(title: str, lines: Iterable[str | None]) -> list[tuple]:
    return [(title, position, text) for position, text in enumerate(lines)]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
