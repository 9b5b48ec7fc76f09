import numpy as np
import pytest

from lexiloom.llm.chebyshev import leading_eigenpairs
from lexiloom.llm.jobs import whitening
from lexiloom.llm.whitening import fit_whitening, whiten
from lexiloom.runtime import sums
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_column_by_id,
    read_embedding_rows,
    embeddings,
    add_conflicting_columns,
)

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "flat under two peaks": np.append([400, 130], np.linspace(69, 48, 62)),
    "steep": 0.3 ** np.arange(100),
    "tied": np.repeat([5.0, 2.0, 1.0], [3, 70, 27]),
    "crowded": np.append(1 + 1e-7 * np.arange(60)[::-1], np.linspace(0.9, 0, 60)),
    "of low rank": np.repeat([3.0, 0.0], [5, 95]),
    "all equal": np.ones(50),
    "zero": np.zeros(50),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_converges_to_leading_eigenpairs(name):
    eigenvalues = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )[0]
    matrix = rotation * eigenvalues @ rotation.T
    result = leading_eigenpairs(matrix.dot, len(eigenvalues), 16, 1e-13)
    np.testing.assert_allclose(
        result.values, eigenvalues[:16], rtol=0, atol=1e-12 * eigenvalues[0]
    )
    np.testing.assert_allclose(
        matrix @ result.vectors,
        result.vectors * result.values,
        rtol=0,
        atol=1e-12 * eigenvalues[0],
    )
    np.testing.assert_allclose(
        result.vectors.T @ result.vectors, np.eye(16), atol=1e-13
    )
    assert result.residual <= 1e-13 and result.passes < 150


def test_chebyshev_filter_needs_few_passes_and_small_block_size():
    """Unfiltered subspace iteration would take over 400 passes on this spectrum."""
    eigenvalues = np.linspace(2, 1, 100)
    block_sizes = []
    result = leading_eigenpairs(
        lambda block: block_sizes.append(block.shape[1])
        or eigenvalues[:, None] * block,
        100,
        24,
        1e-13,
    )
    assert result.passes == len(block_sizes) < 60 and max(block_sizes) <= 24 + 12 + 1


def test_job_matches_dense_decomposition(spark, data_dir):
    expected, _ = brute_force.whitened(
        np.array([vector for _, vector, _ in sorted(read_embedding_rows(data_dir))]), 32
    )
    np.testing.assert_allclose(
        collect_column_by_id(whitening(spark, data_dir), "whitened"),
        expected,
        atol=1e-9,
    )


def test_handles_edge_case_rows_with_large_mean_and_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    base_vectors = np.random.default_rng(2).integers(-50, 50, (60, 5)) * [5, 4, 3, 2, 0]
    base_vectors = np.vstack([base_vectors, base_vectors[[0] * 30]])
    vectors = [
        *(base_vectors + 1e7).tolist(),
        None,
        [1.0, None],
        [float("nan")] * 5,
        [float("-inf")] * 9,
    ]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, [(*row, None) for row in enumerate(vectors)]),
        "vector values whitened",
    )
    model = fit_whitening(embeddings_df.repartition(7))
    expected, variance_ratios = brute_force.whitened(base_vectors, 4)
    result = collect_column_by_id(whiten(embeddings_df, model), "whitened")
    np.testing.assert_allclose(result[:90], expected, atol=1e-12)
    np.testing.assert_allclose(model.explained(), variance_ratios)
    assert (
        result[90:] == [None] * 4 and model.count == 90 and model.identity_error < 1e-12
    )


def test_short_vectors_are_zero_padded_and_oversized_vectors_return_null(spark):
    model = fit_whitening(embeddings(spark, [(None, [], 0), (None, [0.0, 2.0], 0)]))
    unseen_df = embeddings(
        spark, [(1, [9.0], 0), (2, [0.0, 4.0], 0), (3, [0.0] * 3, 0)]
    )
    assert collect_column_by_id(whiten(unseen_df, model), "whitened") == [
        pytest.approx([-1]),
        pytest.approx([3]),
        None,
    ]


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1] * 20] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings_df = embeddings(spark, [(1, vector, 0) for vector in vectors])
    assert collect_column_by_id(
        whiten(embeddings_df, fit_whitening(embeddings_df, 2)), "whitened"
    ) == [[]] * len(vectors)
