"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

import numpy as np
import regex

Edges = Sequence[tuple[str, str, int]]

_WORD_PATTERN = regex.compile(
    r"(?:[\p{L}\p{M}](?:['’.]\p{L})*|\p{Nd}(?:[.,]\p{Nd})*|_)+"
)


def words(text: str | None) -> list[str]:
    return _WORD_PATTERN.findall((text or "").lower())


def runs(tokens: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def two_sided_p_value(t: float, df: int) -> float:
    """Integrate Student's t density numerically; substituting t = sqrt(df) * tan(angle) gives a power of cosine."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(df)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * float(np.trapezoid(np.cos(angles) ** (df - 1), angles))


def components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    component_by_vertex: dict[str, set[str]] = {}
    for src, dst in edges:
        merged = component_by_vertex.get(src, {src}) | component_by_vertex.get(
            dst, {dst}
        )
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in component_by_vertex.items()}


def pagerank(edges: Edges, damping: float = 0.85) -> dict[str, float]:
    vertices = sorted({vertex for edge in edges for vertex in edge[:2]})
    adjacency = np.zeros((len(vertices), len(vertices)))
    for src, dst, weight in edges:
        adjacency[vertices.index(src), vertices.index(dst)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(vertices)
    return dict(zip(vertices, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def _group_edge_fractions(
    edges: Edges, membership: Mapping[str, Hashable]
) -> tuple[Counter, Counter]:
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    volume = 2 * sum(weight for _, _, weight in non_loop_edges)
    edge_fractions = Counter()
    degree_fractions = Counter()
    for src, dst, weight in non_loop_edges:
        for u, v in ((src, dst), (dst, src)):
            edge_fractions[membership[u], membership[v]] += weight / volume
            degree_fractions[membership[u]] += weight / volume
    return edge_fractions, degree_fractions


def modularity(edges: Edges, membership: Mapping[str, Hashable]) -> float:
    edge_fractions, degree_fractions = _group_edge_fractions(edges, membership)
    return sum(
        edge_fractions[group, group] - fraction**2
        for group, fraction in degree_fractions.items()
    )


def greedy_modularity(edges: Edges) -> float:
    """Return the modularity reached by repeatedly merging the two communities with the highest gain."""
    membership = {vertex: vertex for edge in edges for vertex in edge[:2]}
    while True:
        edge_fractions, degree_fractions = _group_edge_fractions(edges, membership)
        gains = [
            (fraction - degree_fractions[a] * degree_fractions[b], a, b)
            for (a, b), fraction in edge_fractions.items()
            if a != b
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= 0:
            return modularity(edges, membership)
        membership = {
            vertex: target if group == source else group
            for vertex, group in membership.items()
        }


def predict_naive_bayes(
    train_docs: Sequence[tuple[str, list[str]]], test_docs: Iterable[list[str]]
) -> list[str]:
    priors = Counter(label for label, _ in train_docs)
    counts = Counter((label, word) for label, tokens in train_docs for word in tokens)
    totals = Counter(label for label, tokens in train_docs for _ in tokens)
    vocabulary = {word for _, word in counts}

    def score(label: str, tokens: list[str]) -> float:
        likelihoods = (
            (counts[label, word] + 1) / (totals[label] + len(vocabulary))
            for word in tokens
            if word in vocabulary
        )
        return math.log(priors[label]) + sum(map(math.log, likelihoods))

    return [
        max(sorted(priors), key=lambda label: score(label, tokens))
        for tokens in test_docs
    ]


def squared_distances(vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Return the squared distance from each unit vector to the centroid of each non-empty cluster."""
    centroids = np.array(
        [
            vectors[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    )
    return 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def k_means_cost(vectors: np.ndarray, k: int, seed: int) -> float:
    initial_indices = np.random.default_rng(seed).choice(len(vectors), k, replace=False)
    assignments = (vectors @ vectors[initial_indices].T).argmax(axis=1)
    prev_assignments = None
    while not np.array_equal(assignments, prev_assignments):
        distances = squared_distances(vectors, assignments)
        assignments, prev_assignments = distances.argmin(axis=1), assignments
    return float(distances.min(axis=1).sum())


def make_piece_cost_fn(counts: dict[str, int]) -> Callable[[str], float]:
    """Return a negative log-probability cost function; out-of-vocabulary multi-character pieces cost infinity."""
    total = sum(counts.values())
    return lambda piece: (
        math.log(total / counts.get(piece, 0.5))
        if piece in counts or len(piece) == 1
        else math.inf
    )


def min_split_cost(
    text: str, cost_fn: Callable[[str], float], lengths: Iterable[int]
) -> float:
    """Return the minimum cost of segmenting ``text`` into single characters or pieces of the given lengths."""
    min_costs = [0.0]
    for end in range(1, len(text) + 1):
        min_costs.append(
            min(
                min_costs[end - size] + cost_fn(text[end - size : end])
                for size in {1, *lengths}
                if size <= end
            )
        )
    return min_costs[-1]
