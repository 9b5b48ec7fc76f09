"""Helpers for comparing a job's result with its DuckDB reference SQL."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from lexiloom.jobs import JOBS
from lexiloom.sources.inputs import SCHEMAS


def _find_reference_sql(job_name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        f"{job_name.upper()}_SQL",
        None,
    )


SQL_BY_JOB = {name: sql for name in JOBS if (sql := _find_reference_sql(name))}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the SQL result, ignoring row order, and return the row count."""
    actual = _normalize_and_sort(result)
    expected = _normalize_and_sort(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-13,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {_find_first_mismatch(actual_col, expected_col)}"
    return actual.num_rows


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort by the non-nested columns, floating-point columns last."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return pa.table(columns, names=table.column_names).sort_by(sort_keys)


def _find_first_mismatch(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> tuple:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0] != pair[1]
    )
