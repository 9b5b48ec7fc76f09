"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import operator
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations, groupby

import numpy as np


def repeated_spans(texts: list[str | None], window: int) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[start : start + window])
        for text in encoded_texts
        for start in range(len(text) - window + 1)
    )
    result = []
    for text in encoded_texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        result.append([match.span() for match in re.finditer(b"\1+", duplicate_mask)])
    return result


def count_repeated_words(texts: list[str], length: int) -> list[int]:
    """Count the words in each text covered by an n-gram of ``length`` words that occurs more than once overall."""
    tokenized = map(str.split, texts)
    ngram_hashes = [
        [
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngram_hashes for ngram in doc_ngrams)
    return [
        len(
            {
                start + offset
                for start, ngram in enumerate(doc_ngrams)
                if counts[ngram] > 1
                for offset in range(length)
            }
        )
        for doc_ngrams in ngram_hashes
    ]


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def find_jaccard_pairs(
    sets: dict[int, frozenset], threshold_percent: int = 80
) -> dict[tuple[int, int], float]:
    similarities = {}
    for left, right in combinations(sorted(sets), 2):
        if intersection_size := len(sets[left] & sets[right]):
            union_size = len(sets[left]) + len(sets[right]) - intersection_size
            if 100 * intersection_size >= threshold_percent * union_size:
                similarities[left, right] = intersection_size / union_size
    return similarities


def find_cosine_pairs(
    rows: list[tuple[int, list | None, int | None]], threshold: float
) -> list[tuple[int, int]]:
    """Return the same-label id pairs with cosine similarity >= ``threshold``, given (id, vector, label) rows."""
    valid_rows = [
        row for row in rows if row[2] is not None and row[1] and None not in row[1]
    ]
    valid_rows = sorted(
        (row for row in valid_rows if np.isfinite(row[1]).all() and any(row[1])),
        key=_label_and_dimension,
    )
    pairs = []
    for _, group in groupby(valid_rows, _label_and_dimension):
        ids, vectors, _ = zip(*group)
        unit_vectors = np.array(vectors) / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        pairs += [
            (ids[a], ids[b])
            for a, b in zip(
                *np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
            )
        ]
    return pairs


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, labels = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (vertex := stack.pop()) not in labels:
                labels[vertex] = start
                stack += neighbours[vertex]
    return labels


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    bins_by_free_space = [0] * (capacity + 1)
    for length in sorted(lengths, reverse=True):
        free_space = next(
            (space for space in range(length, capacity) if bins_by_free_space[space]),
            capacity,
        )
        bins_by_free_space[free_space] -= free_space < capacity
        bins_by_free_space[free_space - length] += 1
    return sum(bins_by_free_space)


def _label_and_dimension(row: tuple) -> tuple[int, int]:
    return row[2], len(row[1])


def hard_negatives(
    rows: Iterable[tuple], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    """Mine hard negatives from (id, vector, label) rows by scoring every pair, and return the sorted triplets."""
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            point = label, [math.floor(256 * x) for x in vector]
            if sum(x * x for x in point[1]) < 2**62:
                points[vec_id] = max(point, points.get(vec_id, point))
    triplets = []
    for anchor in filter(is_anchor, points):
        anchor_label, query = points[anchor]
        scores = {
            candidate: sum(map(operator.mul, query, vector))
            for candidate, (_, vector) in points.items()
        }
        ranking = sorted(
            points.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        negatives = [
            candidate for candidate in ranking if points[candidate][0] != anchor_label
        ]
        for positive in [
            candidate for candidate in ranking if points[candidate][0] == anchor_label
        ][:5]:
            positive_score = scores[positive]
            hard_negative_ids = [
                negative
                for negative in negatives
                if 80 * positive_score <= 100 * scores[negative] <= 100 * positive_score
            ][:5]
            triplets += [
                (anchor, positive, rank, negative, positive_score, scores[negative])
                for rank, negative in enumerate(hard_negative_ids, 1)
            ]
    return sorted(triplets)


def whitened(matrix: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA-whitened rows and the explained variance ratios of the top ``n_components`` components."""
    centred = matrix - matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    top_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(n_components)]
    )
    return (
        centred @ eigenvectors / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )
