"""One-vs-rest logistic regression on sparse feature vectors, with a weight for every word in the vocabulary.

A bounded number of weights, those of the most frequent words, account for most of the fit. They are trained first, in
passes that shuffle only per-task gradients. The weights are then converted to a DataFrame. A join-based pass computes
the gradient over the full vocabulary, which bounds the optimality gap. Accelerated gradient steps follow until that
bound is within tolerance. Rare words need few steps because the L2 penalty largely determines their weights.

MLlib's trainer accepts the same vectors, but it holds every weight on the driver, fits one label at a time, and scales
up rare features internally, so it needs far more passes.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.models.quasi_newton import minimise
from lexiloom.operators.joins import join_lookup
from lexiloom.operators.matrices import vector_to_cells
from lexiloom.runtime.scratch import materialize, release
from lexiloom.runtime.sums import tree_sum

# Feature index of the intercept, which is modelled as an unpenalised feature with value 1 in every example.
INTERCEPT_INDEX = -1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RegressionConfig:
    """Settings for minimising mean log loss plus ``penalty`` times the squared L2 norm, to within ``tolerance``.

    The driver holds at most ``max_dense`` weights per label. This limit does not affect the convergence guarantee.
    """

    penalty: float = 0.0005
    tolerance: float = 1e-4
    max_dense: int = 1 << 18

    def __post_init__(self) -> None:
        if min(self.penalty, self.tolerance, self.max_dense) <= 0:
            raise ValueError("penalty, tolerance and max_dense must be positive")


def fit_weights(
    examples: DataFrame,
    size: int,
    labels: Sequence[str],
    config: RegressionConfig = RegressionConfig(),
) -> DataFrame:
    """Fit a one-vs-rest ``weight`` for each ``label`` and each ``index`` in use, including ``INTERCEPT_INDEX``.

    Each example has a unique ``id``, a ``labels`` array, and ``features``: a sparse count vector of length ``size``,
    ordered by descending frequency. Labels that apply to all examples or to none are omitted from the result.
    """
    examples = examples.select("id", "labels", "features")
    n_rows, *label_counts = examples.agg(
        F.count("*"), *(F.count_if(_has_label(label)) for label in labels)
    ).first()
    labels = [
        label
        for label, label_count in zip(labels, label_counts)
        if 0 < label_count < n_rows
    ]
    if not labels:
        return examples.sparkSession.createDataFrame(
            [], "label string, index int, weight double"
        )

    weights = _fit_dense_warm_start(
        examples, min(size, config.max_dense), labels, n_rows, config
    )
    state = None
    for step in count():
        previous_state = state
        state = _with_gradient(examples, weights, labels, n_rows, config.penalty)
        release(*filter(None, [previous_state]))
        # For a (2 * penalty)-strongly convex loss, the optimality gap is at most |gradient|^2 / (4 * penalty).
        # Requiring a quarter of the tolerance leaves a margin for the intercept, which is not penalised.
        squared_norms = state.agg(
            *(F.sum(F.col("gradient")[i] ** 2) for i in range(len(labels)))
        ).first()
        if max(squared_norms) <= config.penalty * config.tolerance:
            by_label = F.arrays_zip(F.lit(labels).alias("label"), "weight")
            return state.select("index", F.inline(by_label)).select(
                "label", "index", "weight"
            )
        weights = _apply_nesterov_step(state, momentum=step / (step + 3))


def _has_label(label: str) -> Column:
    return F.array_contains("labels", label)


def _fit_dense_warm_start(
    examples: DataFrame,
    size: int,
    labels: Sequence[str],
    n_rows: int,
    config: RegressionConfig,
) -> DataFrame:
    """Fit the first ``size`` features. Return each ``index`` with a ``weight`` per label, copied to ``anchor``."""
    top_cells = F.filter(
        _feature_cells_with_intercept(), lambda cell: cell["index"] < size
    )
    rows = materialize(
        examples.select(
            top_cells.alias("cells"), F.array(*map(_has_label, labels)).alias("targets")
        )
    )
    l2 = np.append(0, np.full(size, 2 * config.penalty))
    curvature = np.tile(
        tree_sum(rows, partial(_sum_squared_features, size=size + 1)) / (4 * n_rows)
        + l2,
        len(labels),
    )
    l2 = np.tile(l2, len(labels))

    def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            tree_sum(rows, partial(_log_loss, weights=point.reshape(len(labels), -1)))
            / n_rows
        )
        return means[-1] + l2 @ point**2 / 2, means[:-1] + l2 * point

    values = (
        minimise(loss_and_gradient, curvature, config.penalty * config.tolerance)
        .reshape(len(labels), -1)
        .T
    )
    release(rows)
    weight = pa.ListArray.from_arrays(
        np.arange(size + 2, dtype=np.int32) * len(labels), values.ravel()
    )
    table = pa.table(
        {
            "index": np.arange(INTERCEPT_INDEX, size, dtype=np.int32),
            "weight": weight,
            "anchor": weight,
        }
    )
    return examples.sparkSession.createDataFrame(table)


def _log_loss(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return the flattened gradient (one row of ``weights`` per label) followed by the loss, summed over the batch."""
    (indices, values), row_ids = (
        _get_feature_entries(batch),
        pc.list_parent_indices(batch["cells"]).to_numpy(),
    )
    targets = (
        batch["targets"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(batch), -1)
        .T
    )
    margins = np.array(
        [
            np.bincount(row_ids, values * label_weights[indices], len(batch))
            for label_weights in weights
        ]
    )
    errors = 0.5 + 0.5 * np.tanh(margins / 2) - targets
    gradient = [
        np.bincount(indices, values * error[row_ids], weights.shape[1])
        for error in errors
    ]
    return np.append(gradient, (np.logaddexp(0, margins) - targets * margins).sum())


def _sum_squared_features(batch: pa.RecordBatch, size: int) -> np.ndarray:
    indices, values = _get_feature_entries(batch)
    return np.bincount(indices, values**2, size)


def _get_feature_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    indices, values = (field.to_numpy() for field in batch["cells"].flatten().flatten())
    return indices - INTERCEPT_INDEX, values


def _feature_cells_with_intercept() -> Column:
    intercept = F.struct(
        F.lit(INTERCEPT_INDEX).alias("index"), F.lit(1.0).alias("value")
    )
    return F.array_append(vector_to_cells("features"), intercept)


def _with_gradient(
    examples: DataFrame,
    weights: DataFrame,
    labels: Sequence[str],
    n_rows: int,
    penalty: float,
) -> DataFrame:
    """Return every index in use with its weights (0 if missing), their ``gradient`` and a ``curvature`` bound."""
    label_indices = range(len(labels))
    value = F.col("value")
    rows = examples.select(
        "id", "labels", _feature_cells_with_intercept().alias("cells")
    )
    zero_filled = {
        name: F.coalesce(name, F.lit([0.0] * len(labels)))
        for name in ("weight", "anchor")
    }
    weighted = join_lookup(
        rows.select("id", F.inline("cells")), weights.drop("anchor"), ["index"]
    )
    margins = F.array(*(F.sum(value * F.col("weight")[i]) for i in label_indices))
    scored = rows.join(
        weighted.groupBy("id").agg(
            margins.alias("margins"), F.sum(value).alias("length")
        ),
        "id",
    )
    errors = [
        0.5
        + 0.5 * F.tanh(F.col("margins")[i] / 2)
        - _has_label(labels[i]).cast("double")
        for i in label_indices
    ]
    cells = scored.withColumn("errors", F.array(*errors)).select(
        "errors", "length", F.inline("cells")
    )
    derivatives = cells.groupBy("index").agg(
        F.array(
            *(F.sum(value * F.col("errors")[i]) / n_rows for i in label_indices)
        ).alias("slope"),
        (F.sum(value * F.col("length")) / (4 * n_rows)).alias("bend"),
    )
    l2 = F.when(F.col("index") == INTERCEPT_INDEX, 0.0).otherwise(2 * penalty)
    gradient = F.zip_with(
        "slope", "weight", lambda loss_gradient, weight: loss_gradient + l2 * weight
    )
    state = (
        derivatives.join(weights, "index", "left")
        .withColumns(zero_filled)
        .withColumn("gradient", gradient)
    )
    return materialize(
        state.withColumn("curvature", F.col("bend") + l2).drop("slope", "bend")
    )


def _apply_nesterov_step(state: DataFrame, momentum: float) -> DataFrame:
    """Take a gradient step to a new ``anchor``, then extrapolate with momentum to get the look-ahead ``weight``."""
    anchor = F.zip_with(
        "weight",
        "gradient",
        lambda weight, gradient: weight - gradient / F.col("curvature"),
    )
    lookahead = F.zip_with(
        anchor, "anchor", lambda new, old: new + momentum * (new - old)
    )
    return state.select("index", lookahead.alias("weight"), anchor.alias("anchor"))
