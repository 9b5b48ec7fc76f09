"""A cover tree for exact top-k maximum inner product search within score windows.

Each vector is augmented with one coordinate so that all have the maximum norm (Bachrach et al., 2014). This preserves
inner products with a query and puts all vectors on a sphere, where a node's covering radius is an angle. The angle
between a query and the node's centre, minus or plus that radius, gives upper and lower score bounds for the subtree.
"""

import math
from collections import deque
from typing import NamedTuple

import numpy as np

from lexiloom.llm.batches import lengths_to_offsets

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# A node at level i has covering radius BASE ** i. The usual base of 2 would split one ball into single points in one
# step, because distances concentrate in high dimensions.
BASE = 1.3
# Upper bound on the floating-point error of distances and angles on the unit sphere.
_ROUNDING_TOLERANCE = 1e-6
_CENTRES_PER_BATCH = 128
_SCORES_PER_BATCH = 1 << 18
_VISITS_PER_BATCH = 1 << 20
_VISIT_DTYPE = np.dtype(
    [("query", np.int32), ("node", np.int32), ("near", np.float64), ("far", np.float64)]
)


class CoverTree(NamedTuple):
    """An array-backed cover tree. Nodes are numbered breadth-first from root 0 and reference vectors by row index.

    All vectors in a node's subtree lie within its radius, which is at most the radius of its level. The centres of
    its children are separated by more than the radius of the next level. Groups too small to become child nodes are
    stored directly as the node's leaves.
    """

    centres: np.ndarray
    levels: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray
    leaf_offsets: np.ndarray
    leaves: np.ndarray

    def children_of(self, node: int) -> np.ndarray:
        return np.arange(*self.child_offsets[node : node + 2])

    def leaves_of(self, node: int) -> np.ndarray:
        return self.leaves[slice(*self.leaf_offsets[node : node + 2])]


class Points(NamedTuple):
    """Integer ``vectors``, one per row, with their ``ids`` and integer ``labels``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by the maximum norm and append a coordinate that gives each unit length."""
    squared_norms = _squared_norms(vectors)
    max_squared_norm = max(squared_norms.max(), 1)
    return np.column_stack(
        [vectors, np.sqrt(max_squared_norm - squared_norms)]
    ) / math.sqrt(max_squared_norm)


def build_tree(vectors: np.ndarray, leaf_size: int) -> CoverTree:
    """Index a non-empty set of vectors. Nodes with at most ``leaf_size`` vectors, or only duplicates, are not split."""
    points = map_to_unit_sphere(vectors)
    nodes = []
    leaves = []
    queue = deque([np.arange(len(points))])
    while queue:
        # The first member is the node's centre.
        members = queue.popleft()
        node_points = points[members]
        distances = np.sqrt(np.maximum(2 - 2 * node_points @ node_points[0], 0))
        radius = max(distances.max(), _ROUNDING_TOLERANCE)
        level = math.ceil(math.log(radius, BASE) - 1e-9)
        children, leaf_groups = [], [members]
        if len(members) > leaf_size and radius > _ROUNDING_TOLERANCE:
            groups = [
                members[group]
                for group in _greedy_cover(node_points, distances, BASE ** (level - 1))
            ]
            children = [
                group for group in groups if len(group) > max(leaf_size // 4, 1)
            ]
            leaf_groups = [
                members[:0],
                *(group for group in groups if len(group) <= max(leaf_size // 4, 1)),
            ]
        queue += children
        leaves.append(np.sort(np.concatenate(leaf_groups)))
        nodes.append((members[0], level, radius, len(children)))
    centres, levels, radii, child_counts = map(np.array, zip(*nodes))
    leaf_offsets = lengths_to_offsets(list(map(len, leaves)))
    return CoverTree(
        centres,
        levels,
        radii,
        1 + lengths_to_offsets(child_counts),
        leaf_offsets,
        np.concatenate(leaves),
    )


def _greedy_cover(
    points: np.ndarray, distances_to_first: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily select centres more than ``radius`` apart, starting with the first point, until all points are covered.

    Returns one index array per centre: the centre itself, followed by the points nearest to it.
    """
    min_cosine = 1 - radius**2 / 2
    centres = [0]
    uncovered = np.flatnonzero(distances_to_first > radius)
    while len(uncovered):
        candidates = uncovered[:_CENTRES_PER_BATCH]
        uncovered = uncovered[_CENTRES_PER_BATCH:]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        selected = np.ones(len(candidates), bool)
        for index in np.flatnonzero(covers.any(axis=1)):
            if selected[index]:
                selected[covers[index]] = False
        centres += candidates[selected].tolist()
        uncovered = uncovered[
            _find_nearest_centres(points[uncovered], points[candidates[selected]])[1]
            < min_cosine
        ]
    assignments, _ = _find_nearest_centres(points, points[centres])
    sort_keys = 2 * assignments + 1
    sort_keys[centres] = 2 * np.arange(len(centres))
    return np.split(
        np.argsort(sort_keys, kind="stable"), np.bincount(sort_keys // 2).cumsum()[:-1]
    )


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and its cosine similarity to that centre."""
    assignments = np.empty(len(points), np.int64)
    cosines = np.empty(len(points))
    for batch in _batch_slices(len(points), _SCORES_PER_BATCH // len(centres)):
        products = points[batch] @ centres.T
        assignments[batch], cosines[batch] = products.argmax(axis=1), products.max(
            axis=1
        )
    return assignments, cosines


class ScoreWindowSearch:
    """Finds the top ``k`` candidates for each query and score window, from ``low`` to ``high`` inclusive.

    Both bounds have one row per query and one column per window. Results rank by descending score, then ascending id.
    A candidate's id must differ from the query's. Its label must match if ``same_label`` is set, and differ otherwise.
    """

    def __init__(
        self,
        tree: CoverTree,
        candidates: Points,
        queries: Points,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._tree = tree
        self._candidates = candidates
        self._queries = queries
        self._same_label = same_label
        # Cauchy-Schwarz upper bound on each query's scores, which also bounds every partial sum.
        self._peaks = np.sqrt(
            _squared_norms(queries.vectors) * _squared_norms(candidates.vectors).max()
        )
        dtype = np.float64 if self._peaks.max() < 2**52 else np.int64
        self._query_vectors = queries.vectors.astype(dtype)
        self._vectors = candidates.vectors.astype(dtype)
        # Each window's lower bound is raised to its current k-th best score as the search proceeds.
        self._floors, self._ceilings = low.copy(), high
        self._scores = np.full((low.size, k), LOWEST)
        self._ids = np.full((low.size, k), HIGHEST)
        self.verified = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, window, id and score of each result. ``verified`` then counts scored query-leaf pairs."""
        query_indices = np.arange(len(self._peaks))
        for batch in _batch_slices(
            len(query_indices), _VISITS_PER_BATCH // len(self._tree.centres)
        ):
            self._descend(query_indices[batch])
        slots, ranks = np.nonzero(self._scores > LOWEST)
        return (
            *np.divmod(slots, self._floors.shape[1]),
            self._ids[slots, ranks],
            self._scores[slots, ranks],
        )

    def _descend(self, queries: np.ndarray) -> None:
        """Traverse the tree best-first for each query, expanding more nodes per step as the lower bounds converge."""
        frontier = self._visits(queries, np.array([0]))
        nodes_per_step = 1
        while len(frontier := frontier[self._worthwhile(frontier)]):
            frontier = frontier[np.lexsort((frontier["near"], frontier["query"]))]
            ranks = np.arange(len(frontier)) - frontier["query"].searchsorted(
                frontier["query"]
            )
            to_expand = frontier[ranks < nodes_per_step]
            pending = [frontier[ranks >= nodes_per_step]]
            to_expand = to_expand[np.argsort(to_expand["node"], kind="stable")]
            nodes, starts = np.unique(to_expand["node"], return_index=True)
            for node, node_queries in zip(
                nodes, np.split(to_expand["query"], starts[1:])
            ):
                leaves = self._tree.leaves_of(node)
                for batch in _batch_slices(
                    len(leaves), _SCORES_PER_BATCH // len(node_queries)
                ):
                    self._verify(node_queries, leaves[batch])
                if len(children := self._tree.children_of(node)):
                    pending.append(self._visits(node_queries, children))
            frontier = np.concatenate(pending)
            nodes_per_step = math.ceil(1.5 * nodes_per_step)

    def _visits(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return all query-node pairs, with ``near`` and ``far`` bounds on the query's angle to the node's vectors."""
        scores = (
            self._query_vectors[queries] @ self._vectors[self._tree.centres[nodes]].T
        )
        angles = np.arccos(
            np.clip(scores / np.maximum(self._peaks[queries, None], 1), -1, 1)
        )
        angular_radii = (
            2 * np.arcsin(np.minimum(self._tree.radii[nodes] / 2, 1))
            + _ROUNDING_TOLERANCE
        )
        visits = np.empty(scores.shape, _VISIT_DTYPE)
        visits["query"], visits["node"] = queries[:, None], nodes
        visits["near"], visits["far"] = angles - angular_radii, angles + angular_radii
        return visits.ravel()

    def _worthwhile(self, visits: np.ndarray) -> np.ndarray:
        """Return a mask of the visits whose score bounds overlap the remaining range of any of the query's windows."""
        queries = visits["query"]
        upper = self._peaks[queries] * (
            np.cos(np.maximum(visits["near"], 0)) + _ROUNDING_TOLERANCE
        )
        lower = self._peaks[queries] * (
            np.cos(np.minimum(visits["far"], np.pi)) - _ROUNDING_TOLERANCE
        )
        floors = self._floors[queries]
        ceilings = self._ceilings[queries]
        return (
            (upper[:, None] >= floors)
            & (lower[:, None] <= ceilings)
            & (floors <= ceilings)
        ).any(axis=1)

    def _verify(self, queries: np.ndarray, leaves: np.ndarray) -> None:
        scores = self._query_vectors[queries] @ self._vectors[leaves].T
        self.verified += scores.size
        floors = self._floors[queries]
        ceilings = self._ceilings[queries]
        eligible = (
            self._queries.labels[queries, None] == self._candidates.labels[leaves]
        ) == self._same_label
        eligible &= (scores >= floors.min(axis=1, keepdims=True)) & (
            scores <= ceilings.max(axis=1, keepdims=True)
        )
        rows, columns = np.nonzero(eligible)
        scores = scores[rows, columns].astype(np.int64)
        ids = self._candidates.ids[leaves[columns]]
        in_window = (scores[:, None] >= floors[rows]) & (
            scores[:, None] <= ceilings[rows]
        )
        hits, windows = np.nonzero(
            in_window & (ids != self._queries.ids[queries[rows]])[:, None]
        )
        self._offer(
            queries[rows[hits]] * floors.shape[1] + windows, scores[hits], ids[hits]
        )

    def _offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top-k lists at ``slots``, which are flattened (query, window) indices."""
        may_improve = (scores > self._scores[slots, -1]) | (ids < self._ids[slots, -1])
        if not may_improve.any():
            return
        affected = np.unique(slots[may_improve])
        k = self._scores.shape[1]
        slots = np.append(affected.repeat(k), slots[may_improve])
        scores = np.append(self._scores[affected], scores[may_improve])
        ids = np.append(self._ids[affected], ids[may_improve])
        order = np.lexsort((ids, ~scores, slots))
        top_k = order[slots[order].searchsorted(affected)[:, None] + np.arange(k)]
        self._scores[affected], self._ids[affected] = scores[top_k], ids[top_k]
        self._floors.flat[affected] = np.maximum(
            self._floors.flat[affected], scores[top_k[:, -1]]
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def _batch_slices(count: int, size: int) -> list[slice]:
    size = max(size, 1)
    return [slice(start, start + size) for start in range(0, count, size)]
