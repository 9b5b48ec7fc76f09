import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lexiloom.llm import embedding_dedup as module
from lexiloom.llm.embedding_dedup import (
    CosineSearchConfig,
    fit_centres,
    find_near_duplicate_vectors,
)
from lexiloom.llm.jobs import embedding_dedup
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import add_conflicting_columns

SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def make_embedding_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def expected(rows, threshold=0.98):
    edges = brute_force.find_cosine_pairs(rows, threshold)
    degrees = Counter(chain(*edges))
    component_ids = brute_force.components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    )


def test_finds_all_pairs_across_cell_and_block_boundaries(spark):
    # In three dimensions, random vectors often exceed the similarity threshold and many lie near a boundary.
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(500, 3)), [1, 2, 3] + 0.1 * rng.normal(size=(250, 3))]
    ).tolist()
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate(vectors + vectors[490:520])
    ]
    config = CosineSearchConfig(cell_vectors=40, iterations=2, block_vectors=16)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(make_embedding_table(rows)), config
        )
    ) == expected(rows)


def test_compares_cells_beyond_max_cells_per_pass(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 3)).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    config = CosineSearchConfig(cell_vectors=20, iterations=1, max_cells=1)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            spark.createDataFrame(make_embedding_table(rows)), config
        )
    ) == expected(rows)


def test_job_finds_injected_near_duplicates(spark, data_dir, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    for vec_id, vector, label in rows[:200]:
        noise = (
            rng.normal(size=len(vector))
            * np.linalg.norm(vector)
            * 0.2
            / math.sqrt(len(vector))
        )
        rows.append((10**6 + vec_id, (vector + noise).tolist(), label))
    pq.write_table(make_embedding_table(rows), tmp_path / "embeddings.parquet")
    actual = collect_sorted_rows(embedding_dedup(spark, tmp_path))
    assert (
        actual == expected(rows)
        and 50 < sum(not is_kept for *_, is_kept in actual) < 200
    )


def test_high_dimensional_vectors_probe_few_cells_with_high_recall(spark, monkeypatch):
    probe_counts, original_tiles = [], module._tiles
    monkeypatch.setattr(
        module,
        "_tiles",
        lambda rows, *args: probe_counts.append(rows.count())
        or original_tiles(rows, *args),
    )
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1000, 768))
    vectors = np.vstack(
        [originals, originals + 0.19 * rng.normal(size=originals.shape)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_degrees = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    embeddings_df = spark.createDataFrame(
        pa.table([np.arange(2000), list(vectors), np.zeros(2000, np.int32)], SCHEMA)
    )
    actual_degrees = np.array(
        [
            row[1]
            for row in collect_sorted_rows(
                find_near_duplicate_vectors(
                    embeddings_df, CosineSearchConfig(cell_vectors=40)
                )
            )
        ]
    )
    assert (
        (actual_degrees <= expected_degrees).all()
        and actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 1500
        and probe_counts[0] <= 6 * 2000
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 0.0], 0),
        (2, [1e300, 0.0], 0),
        (2, [1e300, 0.0], 0),
        (3, [1e-300, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 1),
        (7, [1.0, 0.0, 0.0], 0),
        (8, [-1.0, 0.0], 0),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(
            spark.createDataFrame(make_embedding_table(rows)),
            "n_links kept vector digest",
        )
    )
    duplicates = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 3, 1, False)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(4, 9), *range(100, 112))
    ]
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *duplicates,
        *singletons,
    ]


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame(make_embedding_table([]))
        ).collect()
        == []
    )


def test_centroid_moves_to_mean_direction(spark):
    vectors_df = spark.createDataFrame(pa.table({"vector": [[5.0, 0.0], [0.0, 1.0]]}))
    np.testing.assert_allclose(
        fit_centres(vectors_df, CosineSearchConfig(iterations=1)),
        [[math.sqrt(0.5)] * 2],
    )
