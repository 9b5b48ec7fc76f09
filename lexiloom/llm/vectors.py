"""Helpers for validating embedding columns and converting them to matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors without null elements into a matrix, zero-padded to ``width``. Null vectors become zero rows."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``rows`` rows. The last table may be smaller but is never empty."""
    buffer = None
    for table in (pa.Table.from_batches([batch]) for batch in batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= rows:
            yield buffer[:rows]
            buffer = buffer[rows:]
    if buffer:
        yield buffer
