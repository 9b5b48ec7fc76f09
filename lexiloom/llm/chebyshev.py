"""Matrix-free eigensolver for the leading eigenvectors of a covariance matrix.

Implements the Chebyshev-filtered subspace iteration of Zhou, Saad, Tiago and Chelikowsky (2006). A polynomial of the
matrix damps the unwanted end of the spectrum, QR re-orthonormalizes the block, and Rayleigh-Ritz extracts the
eigenvector estimates. Each matrix product costs one pass over the data, so the solver keeps their number low.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixMultiply = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 12
# Maximum amplification of one column relative to another before the weaker one is lost to rounding error.
_MAX_IMBALANCE = 1e10
# Minimum gap between the damped interval and the smallest wanted eigenvalue, as a fraction of the interval's width.
_MIN_GAP = 0.02
_MIN_GUARD_COLUMNS = 8
_MAX_PROBES = 64


@dataclass(frozen=True)
class Eigenpairs:
    """Descending ``values`` and unit column ``vectors``, each signed so that its largest-magnitude entry is positive.

    ``residual`` is the error bound: the maximum norm of V q - e q, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    multiply: MatrixMultiply, size: int, k: int, tolerance: float
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of a positive semi-definite matrix to a residual within ``tolerance``.

    The block has guard columns beyond ``k``, and is doubled whenever convergence stalls, as when eigenvalues cluster
    around the k-th. A block that spans the whole space gives the exact result, which guarantees termination.
    """
    rng = np.random.default_rng(0)
    num_guard = max(k // 2, _MIN_GUARD_COLUMNS)
    matrix = _LanczosProbedMatrix(multiply, rng.standard_normal(size))
    block = rng.standard_normal((size, min(k + num_guard, size)))
    history = [math.inf] * 2
    while True:
        values, block, image = _rayleigh_ritz(matrix, block)
        residuals = np.linalg.norm(image - block * values, axis=0)[:k] / (
            values[0] or 1
        )
        residual = residuals.max()
        if residual <= tolerance or block.shape[1] == size:
            vectors = block[:, :k]
            signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
            return Eigenpairs(
                values[:k], vectors * signs, float(residual), matrix.passes
            )
        num_locked = int(np.argmax(residuals > tolerance))
        low, high = _damped_interval(values, k, matrix.lowest())
        # Early estimates of the interval are inaccurate, so the first filters use a low degree.
        degree = min(
            _degree(values[[num_locked, k - 1]], low, high, residual / tolerance),
            2 ** (len(history) - 1),
        )
        columns = [
            block[:, :num_locked],
            _apply_chebyshev_filter(
                matrix, block, image, num_locked, low, high, degree
            ),
        ]
        if residual > history[-2] / 2:
            columns.append(
                rng.standard_normal((size, min(len(values), size - len(values))))
            )
        block = np.hstack(columns)
        history = [*history, residual]


class _LanczosProbedMatrix:
    """Matrix operator that appends a Lanczos probe column to each block product to estimate the smallest eigenvalue."""

    def __init__(self, multiply: MatrixMultiply, start: np.ndarray):
        self._multiply = multiply
        self._probes = start[:, None] / np.linalg.norm(start)
        self._images = np.empty((len(start), 0))
        self.passes = 0

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        if self._images.shape[1] == min(len(block), _MAX_PROBES):
            return self._multiply(block)
        product = self._multiply(np.hstack([block, self._probes[:, -1:]]))
        self._images = np.hstack([self._images, product[:, -1:]])
        next_probe = np.linalg.qr(np.hstack([self._probes, product[:, -1:]]))[0][
            :, self._probes.shape[1] :
        ]
        self._probes = np.hstack([self._probes, next_probe])
        return product[:, :-1]

    def lowest(self) -> float:
        """Return the probes' smallest Ritz value minus its error bound. A poor estimate only costs extra passes."""
        probes = self._probes[:, : self._images.shape[1]]
        values, vectors = np.linalg.eigh(probes.T @ self._images)
        return max(
            values[0]
            - np.linalg.norm((self._images - values[0] * probes) @ vectors[:, 0]),
            0,
        )


def _rayleigh_ritz(
    matrix: _LanczosProbedMatrix, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values and Ritz vectors for the span of ``block``, and ``matrix`` times the vectors."""
    basis = np.linalg.qr(block)[0]
    image = matrix @ basis
    projected = basis.T @ image
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], image @ rotation[:, ::-1]


def _damped_interval(
    values: np.ndarray, k: int, lower_bound: float
) -> tuple[float, float]:
    """Return a non-empty interval to damp, from the bottom of the spectrum to the block's smallest Ritz value."""
    kth_value = values[k - 1]
    low = min(
        lower_bound,
        values[-1] - _MIN_GAP * (kth_value - values[-1]),
        kth_value - 1e-12 * values[0],
    )
    return low, max(
        min(values[-1], kth_value - _MIN_GAP * (kth_value - low)),
        low + _MIN_GAP * (kth_value - low),
    )


def _degree(extremes: np.ndarray, low: float, high: float, gain: float) -> int:
    """Return the degree that amplifies the smaller of two eigenvalues by ``gain``, capped to avoid precision loss."""
    max_rate, min_rate = np.arccosh(
        np.maximum((2 * extremes - low - high) / (high - low), 1 + _MIN_GAP)
    )
    max_stable_degree = math.log(_MAX_IMBALANCE) / max(max_rate - min_rate, 1)
    return max(
        min(
            math.ceil(math.log(4 * gain) / min_rate),
            int(max_stable_degree),
            _MAX_DEGREE,
        ),
        1,
    )


def _apply_chebyshev_filter(
    matrix: _LanczosProbedMatrix,
    block: np.ndarray,
    image: np.ndarray,
    num_locked: int,
    low: float,
    high: float,
    degree: int,
) -> np.ndarray:
    """Apply the Chebyshev polynomial that damps ``[low, high]`` to all but the first ``num_locked`` columns.

    The locked (converged) columns are projected out at every step, because rounding error would reintroduce them.
    """
    centre = (high + low) / 2
    half_width = (high - low) / 2
    locked = block[:, :num_locked]

    def shift_and_deflate(columns: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * columns) / half_width
        return shifted - locked @ (locked.T @ shifted)

    previous = block[:, num_locked:]
    current = shift_and_deflate(block[:, num_locked:], image[:, num_locked:])
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matrix @ current) - previous,
        )
    return current
