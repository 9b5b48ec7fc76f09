import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiloom.llm.cover_tree import (
    BASE,
    HIGHEST,
    LOWEST,
    Points,
    ScoreWindowSearch,
    build_tree,
    map_to_unit_sphere,
)
from lexiloom.llm.hard_negatives import NegativeMiningConfig, mine_hard_negatives
from lexiloom.llm.jobs import hard_negatives
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import read_embedding_rows, embeddings, add_conflicting_columns


def generate_points(count, dimensions, seed, spread=100):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dimensions)) * rng.uniform(0, spread, (count, 1))
    return Points(
        rng.permutation(count), rng.integers(0, 3, count), vectors.astype(np.int64)
    )


def get_subtree_leaves(tree, node):
    return np.concatenate(
        [
            tree.leaves_of(node),
            *(get_subtree_leaves(tree, child) for child in tree.children_of(node)),
        ]
    )


def test_tree_satisfies_cover_tree_invariants_and_contains_each_vector_once():
    vectors = generate_points(2000, 4, seed=0).vectors
    tree = build_tree(vectors, leaf_size=4)
    unit_vectors = map_to_unit_sphere(vectors)
    assert sorted(get_subtree_leaves(tree, 0)) == list(range(2000)) and np.allclose(
        np.linalg.norm(unit_vectors, axis=1), 1
    )
    assert len(set(tree.levels)) > 10
    for node, (centre, level, radius) in enumerate(zip(*tree[:3])):
        assert (
            np.linalg.norm(
                unit_vectors[get_subtree_leaves(tree, node)] - unit_vectors[centre],
                axis=1,
            ).max()
            <= radius + 1e-7
        )
        assert (
            radius <= BASE**level + 1e-7
            and (tree.levels[tree.children_of(node)] < level).all()
        )
        siblings = unit_vectors[tree.centres[tree.children_of(node)]]
        sibling_distances = np.linalg.norm(siblings[:, None] - siblings, axis=2)[
            np.triu_indices(len(siblings), 1)
        ]
        assert (sibling_distances > BASE ** (level - 1) - 1e-7).all()


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (3, 2), (3, 100), (40, 100), (4, 10**8)]
)
@pytest.mark.parametrize("same_label", [True, False])
def test_search_matches_full_scan(dimensions, spread, same_label):
    candidates = generate_points(1500, dimensions, 1, spread)
    queries = Points(*(column[:40] for column in candidates))
    scores = queries.vectors @ candidates.vectors.T
    low, high = np.sort(scores[:, 100:106].reshape(-1, 3, 2)).transpose(2, 0, 1).copy()
    low[:, 0], high[:, 0] = LOWEST, HIGHEST
    actual = ScoreWindowSearch(
        build_tree(candidates.vectors, 8), candidates, queries, low, high, 4, same_label
    ).run()
    expected = []
    for query, window in np.ndindex(low.shape):
        mask = (scores[query] >= low[query, window]) & (
            scores[query] <= high[query, window]
        )
        mask &= ((candidates.labels == queries.labels[query]) == same_label) & (
            candidates.ids != queries.ids[query]
        )
        top_k = sorted(zip(-scores[query, mask], candidates.ids[mask]))[:4]
        expected += [
            (query, window, vec_id, -negated_score) for negated_score, vec_id in top_k
        ]
    assert list(zip(*actual)) == expected


def test_prunes_nodes_above_and_below_score_window():
    """70% of candidates score above the window and 30% below its top results, so both sides must be pruned."""
    candidates = generate_points(20_000, 3, seed=2, spread=1000)
    queries = Points(*(column[:50] for column in candidates))
    high = np.quantile(
        queries.vectors @ candidates.vectors.T, 0.3, axis=1, keepdims=True
    ).astype(np.int64)
    tree = build_tree(candidates.vectors, 16)
    low = np.full(high.shape, LOWEST)
    search = ScoreWindowSearch(
        tree, candidates, queries, low, high, 5, same_label=False
    )
    assert len(search.run()[0]) == 50 * 5
    assert search.verified < 0.3 * 50 * 20_000


def test_job_matches_brute_force(spark, data_dir):
    expected = brute_force.hard_negatives(
        read_embedding_rows(data_dir), lambda vec_id: vec_id % 20 == 0
    )
    assert (
        collect_sorted_rows(hard_negatives(spark, data_dir, "vec_id % 20 = 0"))
        == expected
        != []
    )


def test_handles_edge_case_rows_and_ties_across_small_tiles(spark, as_on_a_cluster):
    rng = np.random.default_rng(3)
    vectors = [*(rng.integers(-3, 4, (150, 3)) / 8).tolist(), *[[0.25, 0.25, 0.0]] * 70]
    vectors += [
        None,
        [],
        [0.5],
        [0.0] * 3,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf")] * 3,
        [1e30] * 3,
    ]
    vectors += [[1e6, 3.0, 1.0], [1e6, 3.0, 2.0], [1e6, 3.0, 1.5]]
    rows = [
        (vec_id - 9, vector, [0, 0, 1, 2][vec_id % 4])
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], [1.0] * 3, 2),
        (None, [1.0] * 3, 0),
        (500, [1.0] * 3, None),
    ]
    rows += [(501, [0.5] * 3, 7), (502, [0.5] * 3, 8), (503, [-0.5] * 3, 8)]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, rows), "id vector anchor rank shard"
    )
    triplets_df = mine_hard_negatives(
        embeddings_df,
        F.lit(True),
        NegativeMiningConfig(shard_values=120, block_values=200, leaf_size=2),
    )
    assert collect_sorted_rows(triplets_df) == brute_force.hard_negatives(
        rows, lambda vec_id: True
    )


def test_supports_string_labels_and_anchor_filter_on_any_column(spark):
    embeddings_df = embeddings(
        spark,
        [
            (1, [1.0], 0),
            (2, [1.0], 0),
            (3, [0.875], 1),
            (4, [0.75], 1),
            (5, [1.125], 1),
        ],
    )
    embeddings_df = embeddings_df.withColumns(
        {"label": F.col("label").cast("string"), "is_query": F.col("vec_id") == 1}
    )
    assert collect_sorted_rows(
        mine_hard_negatives(embeddings_df, F.col("is_query"))
    ) == [(1, 2, 1, 3, 256 * 256, 256 * 224)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]])
def test_returns_no_triplets_for_empty_or_single_label_input(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows), F.lit(True)).collect() == []
