"""Weighted PageRank with a guaranteed relative error bound.

The scores are proportional to the solution of visits = 1 + flow(visits), where ``flow`` propagates the damped
share of each vertex's value along its edges. Teleportation, including from dangling vertices, only changes the
scale. If that equation's residual is at most e at every vertex, then the relative error of every vertex's visits
is at most e, which gives the convergence criterion.

Plain power iteration needs about 60 shuffles to converge. Every few steps, reduced rank extrapolation (Sidi, 2008)
finds the combination of iterates with the smallest residual, which typically cuts the shuffles to a quarter.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import total
from lexiloom.graphs.vertices import vertices
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.scratch import materialize, release

_STEPS_PER_PASS = 4
_RESIDUALS = [f"residual{step}" for step in range(_STEPS_PER_PASS + 1)]


def pagerank(
    edges: DataFrame, weight: str = "n", damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each vertex's ``name`` and ``score``. Scores sum to 1, with a relative error of at most ``tolerance``."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"need 0 <= damping < 1 and a positive tolerance, got {damping} and {tolerance}"
        )
    checkpoint = materialize(edges.select("src", "dst", weight))
    routes = _build_transitions(checkpoint, weight, damping)
    state = (
        routes.filter("is_own")
        .select("src", F.lit(0.0), F.lit(1.0))
        .toDF("src", "visits", _RESIDUALS[0])
    )
    error = 1.0
    # Normalizing the visits to sum to 1 can double their relative error.
    while error > tolerance / (2 + tolerance):
        stale = checkpoint
        checkpoint = materialize(
            reduce(_propagate_residual, [routes] * _STEPS_PER_PASS, state)
        )
        release(stale)
        state, error = _extrapolate(checkpoint)
    release(routes)
    with_total = with_group_aggregates(state, state, [], all_visits=F.sum("visits"))
    return with_total.select(
        F.col("src").alias("name"),
        (F.col("visits") / F.col("all_visits")).alias("score"),
    )


def _build_transitions(edges: DataFrame, weight: str, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (``share``), and add a zero-share self-loop per vertex."""
    transitions = with_group_aggregates(
        edges, edges, ["src"], leaving=F.sum(weight)
    ).select(
        "src",
        "dst",
        (damping * F.col(weight) / F.col("leaving")).alias("share"),
        F.lit(False).alias("is_own"),
    )
    return materialize(
        transitions.union(
            vertices(edges).select("name", "name", F.lit(0.0), F.lit(True))
        )
    )


def _propagate_residual(state: DataFrame, routes: DataFrame) -> DataFrame:
    """Append the residual of the next iterate. Existing columns are carried over via the ``is_own`` self-loops."""
    _, visits, *residuals = state.columns
    return (
        join_lookup(routes, state, ["src"])
        .groupBy(F.col("dst").alias("src"))
        .agg(
            *[
                F.sum(F.when(F.col("is_own"), F.col(name))).alias(name)
                for name in [visits, *residuals]
            ],
            F.sum(F.col("share") * F.col(residuals[-1])).alias(
                _RESIDUALS[len(residuals)]
            ),
        )
    )


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Apply reduced rank extrapolation and return the next state and its maximum absolute residual.

    Falls back to the last iterate if it has a smaller L1 residual, so extrapolation never loses progress.
    """
    inner_products = F.array(
        *[
            total(F.col(left) * F.col(right))
            for left in _RESIDUALS
            for right in _RESIDUALS
        ]
    )
    gram = np.reshape(state.agg(inner_products).first()[0], (len(_RESIDUALS), -1))
    last_coeffs = np.eye(len(_RESIDUALS))[-1]
    directions = np.eye(len(_RESIDUALS))[:-1] - last_coeffs
    step_sizes = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ last_coeffs, rcond=1e-13
    )[0]
    candidates = [last_coeffs, last_coeffs + step_sizes @ directions]

    abs_residuals = [F.abs(_weighted_sum(coeffs)) for coeffs in candidates]
    errors = state.agg(
        *[F.struct(total(r).alias("sum"), F.max(r).alias("max")) for r in abs_residuals]
    ).first()
    coeffs, error = min(
        zip(candidates, errors), key=lambda candidate: candidate[1]["sum"]
    )
    # Iterate j is the initial state plus all residuals before j, so a residual's weight is the sum of later coefficients.
    visits = F.col("visits") + _weighted_sum(1 - np.cumsum(coeffs))
    return (
        state.select(
            "src", visits.alias("visits"), _weighted_sum(coeffs).alias(_RESIDUALS[0])
        ),
        error["max"] or 0.0,
    )


def _weighted_sum(weights: np.ndarray) -> Column:
    return reduce(
        operator.add,
        (F.col(name) * float(weight) for name, weight in zip(_RESIDUALS, weights)),
    )
