"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

The covariance matrix is never materialised. Each eigensolver step is one pass in which every task centres its rows X
and accumulates ``X.T @ (X @ Q)`` for a narrow block Q. Partial sums are merged by tree aggregation. The cost is
therefore linear in both rows and dimensions, and the driver only holds matrices the size of Q.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.batches import Batches
from lexiloom.llm.chebyshev import leading_eigenpairs
from lexiloom.llm.vectors import as_matrix, is_finite_vector
from lexiloom.runtime.scratch import materialize, release
from lexiloom.runtime.sums import tree_sum

_VALUES_PER_BATCH = 1 << 19
# Variances below this fraction of the largest are treated as rounding noise.
_NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """Parameters fitted by ``fit_whitening`` on ``count`` vectors. All covariances are normalised by ``count``.

    The mean is ``origin + shift``, stored separately to preserve precision when it is far from zero. The columns of
    ``components`` are unit eigenvectors of the covariance, and ``variances`` are their eigenvalues in descending order.
    ``identity_error`` is the maximum absolute difference between the measured covariance of the whitened vectors and
    the identity matrix.
    """

    count: int
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame, components: int = 32, tolerance: float = 1e-13
) -> WhiteningModel:
    """Fit the top ``components`` principal components of the ``embedding`` column.

    ``tolerance`` bounds the residual relative to the largest eigenvalue. Zero-variance directions cannot be whitened
    and are dropped, so there are fewer components than distinct vectors, and none for empty input. Repeated eigenvalues
    get an arbitrary orthonormal basis of their eigenspace.

    Vectors that are null or contain a null or non-finite element are ignored. The rest may have any length, and
    shorter ones are zero-padded. Rows are not deduplicated. No other column is read.
    """
    if components < 1 or tolerance <= 0:
        raise ValueError("components and tolerance must be positive")
    vector = F.col("embedding").cast("array<double>")
    vectors = embeddings.filter(is_finite_vector(vector)).select(vector.alias("vector"))
    count, width, reference_vector = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max("vector")
    ).first()
    if not width:
        return WhiteningModel(
            count, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0)
        )

    origin = np.pad(reference_vector, (0, width - len(reference_vector)))
    packed = materialize(
        vectors.mapInArrow(partial(_pack_vectors, origin=origin), "values binary")
    )
    shift = (
        tree_sum(
            packed,
            lambda batch: sum(
                block.sum(axis=0) for block in _unpack_vectors(batch, width)
            ),
        )
        / count
    )

    def mean_over_centred(aggregate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return (
            tree_sum(
                packed,
                lambda batch: sum(
                    aggregate(block - shift) for block in _unpack_vectors(batch, width)
                ),
            )
            / count
        )

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        return mean_over_centred(
            lambda centred: centred.T @ (centred @ matrix)
        ).reshape(matrix.shape)

    eigenpairs = leading_eigenpairs(
        multiply_by_covariance, width, min(components, width), tolerance
    )
    above_noise = eigenpairs.values > _NOISE_FLOOR * eigenpairs.values[0]
    eigenvectors = eigenpairs.vectors[:, above_noise]
    variances = eigenpairs.values[above_noise]

    def compute_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ eigenvectors / np.sqrt(variances)
        return np.append(np.square(centred).sum(), whitened.T @ whitened)

    total_variance, *covariance = mean_over_centred(compute_moments)
    release(packed)
    error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return WhiteningModel(
        count,
        origin,
        shift,
        eigenvectors,
        variances,
        float(total_variance),
        float(error),
        eigenpairs.passes,
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` array column holding the transformed ``embedding``, with one value per model component.

    The result is null if the vector is null, contains a null or non-finite element, or is longer than any seen during
    fitting. Shorter vectors are zero-padded. Rows are transformed independently, so IDs may be null or duplicated.
    Empty input returns an empty DataFrame. Other columns are preserved; an existing ``whitened`` column is replaced.
    """

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        projection = model.components / np.sqrt(model.variances)
        for vectors in batches:
            values = (
                as_matrix(vectors, len(model.origin)) - model.origin - model.shift
            ) @ projection
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(model.variances)
            yield pa.ListArray.from_arrays(
                offsets, values.ravel(), mask=vectors.is_null()
            )

    vector = F.col("embedding").cast("array<double>")
    valid_vector = F.when(
        is_finite_vector(vector) & (F.size(vector) <= len(model.origin)), vector
    )
    # Mark the UDF nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    return embeddings.withColumn("whitened", project.asNondeterministic()(valid_vector))


def _pack_vectors(batches: Batches, origin: np.ndarray) -> Batches:
    """Subtract ``origin`` and serialise each vector as raw doubles, so later passes avoid per-element conversion."""
    for batch in batches:
        buffer = pa.py_buffer(
            (as_matrix(batch["vector"], len(origin)) - origin).tobytes()
        )
        fixed_width = pa.Array.from_buffers(
            pa.binary(origin.nbytes), len(batch), [None, buffer]
        )
        yield pa.record_batch({"values": fixed_width.cast(pa.binary())})


def _unpack_vectors(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    buffer = batch["values"].cast(pa.binary(8 * width)).buffers()[1]
    matrix = np.frombuffer(buffer, count=len(batch) * width).reshape(-1, width)
    return np.array_split(
        matrix, min(math.ceil(matrix.size / _VALUES_PER_BATCH), len(matrix))
    )
