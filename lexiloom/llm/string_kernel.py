"""A gap-weighted subsequence kernel on words and phrases, and a support vector machine on its Nyström features.

Implements a normalized form of the kernel from Lodhi et al., "Text Classification using String Kernels" (2002).
Matches with large gaps are pruned as in Seewald and Kleedorfer, "Lambda Pruning" (2007).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

# Subsequences are hashed to this many bits.
_SLOT_BITS = 22
_FEATURES_PER_BATCH = 1 << 17
# The odd 32-bit number nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of ``order`` characters. Word boundaries count as characters.

    Each skipped character multiplies a subsequence's weight by ``decay``, and at most ``max_gaps`` are skipped.
    """

    order: int = 4
    decay: float = 0.5
    max_gaps: int = 3

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``landmarks``."""
        columns, slots, values = self._sparse(landmarks)
        used_slots, rows = np.unique(slots, return_inverse=True)
        slot_to_row = np.zeros(1 << _SLOT_BITS, np.int32)
        slot_to_row[used_slots] = np.arange(1, len(used_slots) + 1)
        landmark_weights = np.zeros((len(used_slots) + 1, len(landmarks)), np.float32)
        np.add.at(landmark_weights, (rows + 1, columns), values)
        result = np.zeros((len(words), len(landmarks)), np.float32)
        for word_indexes, word_slots, weights in self._features(words):
            for word_index, word_rows, word_weights in zip(
                word_indexes, slot_to_row[word_slots], weights
            ):
                result[word_index] = (
                    word_weights[word_rows > 0]
                    @ landmark_weights[word_rows[word_rows > 0]]
                )
        return result

    def fold(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Collapse a weighted sum of kernels with ``landmarks`` into one weight per hash slot, for use in ``apply``."""
        columns, slots, values = self._sparse(landmarks)
        return np.bincount(
            slots, values * coefficients[columns], 1 << _SLOT_BITS
        ).astype(np.float32)

    def apply(self, words: Sequence[str], slot_weights: np.ndarray) -> np.ndarray:
        """Score each word with the weights from ``fold``. The cost is independent of the number of landmarks."""
        result = np.zeros(len(words), np.float32)
        for word_indexes, slots, weights in self._features(words):
            result[word_indexes] = np.einsum(
                "ij,ij->i", slot_weights.take(slots), weights
            )
        return result

    def screen(
        self, text: str, starts: np.ndarray, stops: np.ndarray, slot_weights: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the ``apply`` score of each text span, valid wherever that score is positive.

        Each span must start and end with a space. Overlapping spans share subsequences, so each subsequence is looked
        up once and a span's total is a difference of prefix sums. The total is divided by the minimum norm for the
        span's length, which is the norm when no subsequence repeats.
        """
        padded = text + " " * (self.order + self.max_gaps)
        char_hashes = list(
            self._mixed(np.frombuffer(padded.encode("utf-32-le"), "<u4"))
        )
        weights = np.zeros((self.max_gaps + 1, len(text) + 1), np.float32)
        for pattern in self._shapes():
            hashes = reduce(
                np.add,
                (
                    codes[offset : offset + len(text)]
                    for codes, offset in zip(char_hashes, pattern)
                ),
            )
            weights[pattern[-1] + 1 - self.order, 1:] += slot_weights.take(
                hashes >> (32 - _SLOT_BITS), mode="wrap"
            )
        sums = np.zeros(len(starts))
        squared_norms = np.full(len(starts), 1e-9)
        for gaps, prefix_sums in enumerate(weights.cumsum(axis=1, dtype=float)):
            ends = np.maximum(stops - (self.order + gaps - 1), starts)
            sums += self.decay**gaps * (prefix_sums[ends] - prefix_sums[starts])
            squared_norms += (
                math.comb(self.order - 2 + gaps, gaps)
                * self.decay ** (2 * gaps)
                * (ends - starts)
            )
        return sums / np.sqrt(squared_norms)

    def _shapes(self) -> np.ndarray:
        """Return the character offsets of each subsequence pattern, relative to its first character."""
        return np.array(
            [
                (0, *rest)
                for rest in combinations(
                    range(1, self.order + self.max_gaps), self.order - 1
                )
            ]
        )

    def _mixed(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the character hashes for each subsequence position. A subsequence's hash is their sum."""
        for _ in range(self.order):
            codes = (codes ^ (codes >> 15)) * _HASH_MULTIPLIER + 1
            codes = (codes ^ (codes >> 13)) * _HASH_MULTIPLIER
            yield codes

    def _sparse(self, words: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the words' features in sparse coordinate (COO) format: word indexes, hash slots and weights."""
        parts = [
            (word_indexes.repeat(slots.shape[1]), slots.ravel(), weights.ravel())
            for word_indexes, slots, weights in self._features(words)
        ]
        return tuple(map(np.concatenate, zip(np.empty((3, 0), int), *parts)))

    def _features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indexes, subsequence hash slots and L2-normalized weights for batches of equal-length words."""
        lengths = np.fromiter(map(len, words), int, len(words)) + 2
        patterns = self._shapes()
        for length in np.unique(lengths[lengths >= self.order]).tolist():
            positions = (np.arange(length)[:, None, None] + patterns).reshape(
                -1, self.order
            )
            positions = positions[positions[:, -1] < length]
            gaps = (positions[:, -1] - positions[:, 0] + 1 - self.order).astype(
                np.uint32
            )
            group = np.flatnonzero(lengths == length)
            for word_indexes in np.array_split(
                group,
                min(len(group) * len(positions) // _FEATURES_PER_BATCH + 1, len(group)),
            ):
                text = "".join(
                    [f" {words[word_index]} " for word_index in word_indexes.tolist()]
                )
                characters = (
                    np.frombuffer(text.encode("utf-32-le"), "<u4")
                    .reshape(-1, length)
                    .T.copy()
                )
                hashes = sum(
                    codes[offsets]
                    for codes, offsets in zip(self._mixed(characters), positions.T)
                )
                slots = (hashes >> (32 - _SLOT_BITS)).T.copy()
                yield word_indexes, slots, self._unit_weights(slots, gaps)

    def _unit_weights(self, slots: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        decay_powers = (self.decay ** np.arange(self.max_gaps + 1)).astype(np.float32)
        sorted_keys = np.sort(slots << 8 | gaps, axis=1)
        is_last = np.ones(slots.shape, bool)
        is_last[:, :-1] = sorted_keys[:, 1:] ^ sorted_keys[:, :-1] > 0xFF
        # Differencing the cumulative weights at each subsequence's last occurrence gives its total weight.
        cumulative = np.maximum.accumulate(
            decay_powers.take(sorted_keys & 0xFF).cumsum(axis=1) * is_last, axis=1
        )
        slot_totals = np.diff(cumulative, axis=1, prepend=np.float32(0))
        return (
            decay_powers[gaps]
            / np.sqrt(np.einsum("ij,ij->i", slot_totals, slot_totals))[:, None]
        )


def nystrom_map(gram: np.ndarray) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with cost-weighted squared hinge loss, and return its L2-regularized weights and bias.

    Uses the finite Newton method of Keerthi and DeCoste (2005), with a step-halving line search.
    """
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * signs[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        active = signed_features @ weights < 1
        scaled = signed_features[active] * np.sqrt(costs[active, None])
        step = (
            np.linalg.solve(
                scaled.T @ scaled + np.eye(len(weights)),
                costs[active] @ signed_features[active],
            )
            - weights
        )
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(new_weights) >= loss(weights) * (1 - 1e-4):
            return new_weights[:-1], float(new_weights[-1])
        weights = new_weights
