"""Limited-memory BFGS (L-BFGS) for smooth convex losses where each evaluation costs one pass over the data."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
_ARMIJO_CONSTANT = 1e-4
_MAX_BACKTRACKING_STEPS = 30


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    curvature: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise from zero until the squared gradient norm is at most ``tolerance`` or rounding error stalls progress.

    ``objective`` returns the loss and its gradient. ``curvature`` is a rough positive estimate of the Hessian diagonal.
    """
    point = np.zeros(len(curvature))
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(point)
    while gradient @ gradient > tolerance:
        step = -_apply_inverse_hessian(gradient, history, curvature)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = objective(point + step)
            if new_loss < loss + _ARMIJO_CONSTANT * (gradient @ step):
                break
            step /= 2
        else:
            return point
        history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    """Apply Nocedal's two-loop recursion to ``vector``, using the recent steps and gradient differences."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector / curvature
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
