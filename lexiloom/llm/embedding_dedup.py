"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity.

This extends Abbas et al., "SemDeDup" (2023), to handle cell boundaries. Each vector is assigned to the cell of its
nearest centre (its *home* cell) and replicated to every cell whose boundary is within half the link distance; each
vector-cell pair is a *visit*. If two linked vectors are in different cells, one is that close to their shared
boundary, so no link is missed. In high dimensions most boundaries are that close, so cells are processed in several
shuffle rounds to avoid having all replicas on disk at once.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.graphs.components import label_components, min_component_labels
from lexiloom.llm.batches import Batches, expand_ranges, lengths_to_offsets
from lexiloom.operators.joins import join_lookup
from lexiloom.runtime.scratch import materialize, release

# Caps the size of the broadcast centres at 128 MB.
MAX_CENTRE_VALUES = 1 << 24
_PRODUCTS_AT_ONCE = 1 << 21
_ROUNDING = 1e-9


@dataclass(frozen=True)
class CosineSearchConfig:
    """Search settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    Each round shuffles at most ``max_cells`` visits per vector on average, and None uses a single round; all links are
    found either way. K-means fits about one centre per ``cell_vectors`` vectors, in ``iterations`` passes over the
    data. Each cell is compared in blocks of about ``block_vectors`` vectors.
    """

    threshold: float = 0.98
    cell_vectors: int = 1000
    iterations: int = 3
    block_vectors: int = 1024
    max_cells: int | None = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.cell_vectors, self.block_vectors, self.max_cells or 1) < 1
        ):
            raise ValueError(
                "threshold must lie between 0 and 1, and sizes must be positive"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (smallest id in its component) and ``kept`` flag.

    Only vectors with the same non-null ``label`` and length are compared. An ``embedding`` that is null, empty or all
    zeros, or has a null or non-finite element, has no links. A row with a null id also has no links; it gets a null
    component and is kept. Duplicate rows count as separate vectors, and rows that share an id share a component.
    Empty input gives empty output. No other columns are read.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.unhex(F.md5(F.to_json(F.struct("label", "embedding"))))
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        "label",
        vector,
    )
    rows = materialize(rows.toDF("vec_id", "digest", "label", "vector"))
    by_vector = rows.dropna(subset="digest").groupBy("digest", "label", "vector")
    unique_vectors = materialize(
        by_vector.agg(
            F.min("vec_id").alias("representative"), F.count("*").alias("copies")
        )
    )

    links = materialize(_find_links(unique_vectors, search))
    link_counts = links.groupBy("digest").agg(F.sum("links").alias("n_links"))
    duplicate_edges = rows.join(unique_vectors, "digest").select(
        "vec_id", "representative"
    )
    edges = (
        links.select("representative", "root")
        .union(duplicate_edges)
        .toDF("src", "dst")
        .filter("src != dst")
    )
    components = label_components(edges).toDF("vec_id", "component_id")
    release(unique_vectors)

    joined = join_lookup(
        join_lookup(rows.select("vec_id", "digest"), link_counts, ["digest"]),
        components,
        ["vec_id"],
    )
    component = F.coalesce("component_id", "vec_id")
    columns = (
        F.coalesce("n_links", F.lit(0)),
        component,
        component.eqNullSafe(F.col("vec_id")),
    )
    return joined.select("vec_id", *columns).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )


def fit_centres(vectors: DataFrame, search: CosineSearchConfig) -> np.ndarray:
    """Fit unit-length centres with Lloyd's algorithm over the whole ``vector`` column, which must hold valid vectors.

    Shorter vectors are zero-padded. Centres of empty clusters are dropped, as are near-duplicates of an earlier
    centre, because both would compete for the same dense cluster.
    """
    count, width = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_centres = min(
        math.ceil(count / search.cell_vectors), max(MAX_CENTRE_VALUES // width, 1)
    )
    # Pre-filter on the hash so that each task does not send its own top ``n_centres`` vectors.
    sample_hash = F.xxhash64("vector")
    seeds = (
        vectors.filter(
            sample_hash / 2.0**64 + 0.5 <= (2 * n_centres + 50) / max(count, 1)
        )
        .orderBy(sample_hash)
        .limit(n_centres)
    )
    centres = _deduplicate_centres(
        _to_unit_matrix(seeds.select("vector").toArrow()["vector"], width),
        search.threshold,
    )
    for _ in range(search.iterations if count else 0):
        broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)
        sum_partition = partial(_sum_by_cell, centres=broadcast_centres)
        partial_sums = vectors.select("vector").mapInArrow(
            sum_partition, "slot long, sum double"
        )
        totals = partial_sums.groupBy("slot").agg(F.sum("sum").alias("sum")).toArrow()
        broadcast_centres.destroy()
        sums = np.zeros(centres.shape)
        sums.put(totals["slot"].to_numpy(), totals["sum"].to_numpy())
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centres = _deduplicate_centres(
                sums[norms > 0] / norms[norms > 0, None], search.threshold
            )
    return centres


def _find_links(unique_vectors: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Return partial ``links`` counts per ``digest``, each with an edge from its ``representative`` to a ``root``."""
    centres = unique_vectors.sparkSession.sparkContext.broadcast(
        fit_centres(unique_vectors, search)
    )

    @F.arrow_udf("home long, core boolean, cells array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        chunks = _parts(vectors, centres.value)
        return pa.concat_arrays(
            [_place(units, centres.value, search) for units in chunks]
        )

    assigned = unique_vectors.withColumn("place", assign_cells("vector")).select(
        *unique_vectors.columns, "place.*"
    )
    assigned = materialize(assigned.withColumn("width", F.size("vector")))
    cell_key = ["label", "width", "cell"]

    # Core vectors are within half the threshold angle of their centre, so they are all linked and need no comparison.
    core = assigned.filter("core").withColumnRenamed("home", "cell")
    totals = core.groupBy(*cell_key).agg(
        F.sum("copies").alias("total"), F.min("representative").alias("root")
    )
    core_links = join_lookup(core, totals, cell_key).select(
        "digest", F.col("total") - F.col("copies"), "representative", "root"
    )
    duplicate_links = assigned.filter("copies > 1").select(
        "digest", F.col("copies") - 1, "representative", "representative"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, search.threshold)

    visits = assigned.withColumn("cell", F.explode("cells"))
    round_links = []
    for first_cell, last_cell in _plan_shuffle_rounds(visits, search.max_cells):
        tiles = _tiles(
            visits.filter(F.col("cell").between(first_cell, last_cell)),
            cell_key,
            search.block_vectors,
        )
        tile_links = tiles.groupBy(*cell_key, "row", "column").applyInArrow(
            compare, "digest binary, links long, representative long, root long"
        )
        round_links.append(materialize(tile_links))
    return reduce(DataFrame.union, [*round_links, core_links, duplicate_links]).toDF(
        "digest", "links", "representative", "root"
    )


def _plan_shuffle_rounds(visits: DataFrame, max_cells: int | None) -> list[list[int]]:
    """Split the cells into inclusive ranges, each with at most ``max_cells`` times as many visits as total vectors."""
    # Safe to collect: there is one row per centre.
    cell_counts = sorted(
        visits.groupBy("cell")
        .agg(F.count("*"), F.count_if(F.col("cell") == F.col("home")))
        .collect()
    )
    capacity = (
        max_cells * sum(n_members for *_, n_members in cell_counts)
        if max_cells
        else math.inf
    )
    rounds, remaining = [], 0
    for cell, n_visits, _ in cell_counts:
        if n_visits > remaining:
            rounds.append([cell, cell])
            remaining = capacity
        rounds[-1][1], remaining = cell, remaining - n_visits
    return rounds


def _tiles(visits: DataFrame, cell: list[str], block_vectors: int) -> DataFrame:
    """Pair each block of a cell's members with each block of its probes (replicas and non-core members)."""
    is_member = F.col("cell") == F.col("home")
    is_probe = ~(is_member & F.col("core"))
    block_counts = [
        F.ceil(F.count_if(condition) / block_vectors)
        for condition in (is_member, is_probe)
    ]
    grid_sizes = (
        visits.groupBy(*cell)
        .agg(*block_counts)
        .toDF(*cell, "rows", "columns")
        .filter("rows > 0 and columns > 0")
    )
    # Materializing gives Spark the size of this table, so it can avoid shuffling the vectors when the table is small.
    visits = join_lookup(visits, materialize(grid_sizes), cell, "inner")

    def replicate_blocks(
        condition: Column, block_axis: str, other_axis: str
    ) -> DataFrame:
        blocks = visits.filter(condition).withColumn(
            block_axis, F.pmod(F.xxhash64("digest"), F.col(f"{block_axis}s"))
        )
        return blocks.withColumn(
            other_axis,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other_axis}s") - 1)),
        )

    left = replicate_blocks(is_member, "row", "column")
    right = replicate_blocks(is_probe, "column", "row")
    return left.withColumn("left", F.lit(True)).unionByName(
        right.withColumn("left", F.lit(False))
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    units = _to_unit_matrix(tile["vector"], tile["width"][0].as_py())
    cell = tile["cell"][0].as_py()
    is_left, is_core, home, copies = (
        tile[name].to_numpy() for name in ("left", "core", "home", "copies")
    )
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(~is_left)
    rows, columns = np.nonzero(
        units[left_indices] @ units[right_indices].T >= threshold
    )
    left = left_indices[rows]
    right = right_indices[columns]

    # Deduplicate pairs: non-core members appear in both orders, and vectors visiting each other's cell appear in both.
    digest_rank = pc.rank(tile["digest"], tiebreaker="dense").to_numpy()
    cells = tile["cells"].combine_chunks()
    visit_keys = (
        cells.flatten().to_numpy() * len(tile)
        + pc.list_parent_indices(cells).to_numpy()
    )
    seen_in_earlier_cell = (home[right] < cell) & np.isin(
        home[right] * len(tile) + left, visit_keys
    )
    keep = np.where(
        home[right] == cell,
        is_core[left] | (digest_rank[left] < digest_rank[right]),
        ~seen_in_earlier_cell,
    )
    left, right = left[keep], right[keep]

    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    roots = tile["representative"].take(min_component_labels(left, right, len(tile)))
    result = {
        "digest": tile["digest"],
        "links": link_counts,
        "representative": tile["representative"],
        "root": roots,
    }
    return pa.table(result).filter(link_counts > 0)


def _place(
    units: np.ndarray, centres: np.ndarray, search: CosineSearchConfig
) -> pa.Array:
    threshold = search.threshold
    cosines = units @ centres.T
    home = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1)
    # The distance to the boundary of two cells is the difference in cosines divided by the distance between centres.
    centre_distances = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
    boundary_distances = (max_cosine[:, None] - cosines) / np.maximum(
        centre_distances, _ROUNDING
    )
    boundary_distances[np.arange(len(units)), home] = -1
    visited = boundary_distances <= math.sqrt(2 - 2 * threshold) / 2 + _ROUNDING
    cells = pa.ListArray.from_arrays(
        lengths_to_offsets(visited.sum(axis=1)).astype(np.int32),
        np.nonzero(visited)[1].copy(),
    )
    is_core = max_cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING
    return pa.StructArray.from_arrays(
        [pa.array(home), pa.array(is_core), cells], ["home", "core", "cells"]
    )


def _sum_by_cell(batches: Batches, centres: Broadcast) -> Batches:
    sums = np.zeros(centres.value.shape)
    for batch in batches:
        for units in _parts(batch["vector"], centres.value):
            np.add.at(sums, (units @ centres.value.T).argmax(axis=1), units)
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch({"slot": flat_indices, "sum": sums.take(flat_indices)})


def _deduplicate_centres(centres: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centres whose cosine similarity to an earlier centre is at least ``threshold``."""
    step = max(_PRODUCTS_AT_ONCE // max(len(centres), 1), 1)
    is_duplicate = np.zeros(len(centres), bool)
    for start in range(0, len(centres), step):
        cosines = centres[start : start + step] @ centres[: start + step].T
        is_duplicate[start : start + step] = np.tril(
            cosines >= threshold, start - 1
        ).any(axis=1)
    return centres[~is_duplicate]


def _parts(vectors: pa.Array, centres: np.ndarray) -> list[np.ndarray]:
    """Normalize the vectors and split them into chunks to bound the memory used when multiplying by the centres."""
    units = _to_unit_matrix(vectors, centres.shape[1])
    return np.array_split(units, len(units) * len(centres) // _PRODUCTS_AT_ONCE + 1)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    starts = np.arange(len(vectors)) * width
    flat_indices = expand_ranges(
        starts, starts + pc.list_value_length(vectors).to_numpy()
    )
    matrix.put(flat_indices, pc.list_flatten(vectors).to_numpy())
    # Rescale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
