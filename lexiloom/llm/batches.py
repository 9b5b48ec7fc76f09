"""Helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 24 << 20


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Split rows into slices of a few megabytes each, to bound the memory a task uses for intermediate results."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // _BLOCK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split the input into non-empty batches that each hold a few megabytes of ``column``."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )
    # The Python worker is reused, and its next task may need this memory outside the Arrow pool.
    pa.default_memory_pool().release_unused()


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.repeat(stops - lengths.cumsum(), lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


class WordCache:
    """Memoizes an expensive vectorized function per distinct word. The cache resets when it exceeds its size limit."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        if self._words is None or self._words.nbytes > _MAX_CACHE_BYTES:
            self._words, self._values = encoded.dictionary, self._function(
                encoded.dictionary
            )
            return self._values.take(encoded.indices)
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._function(uncached_words)])
        return self._values.take(cache_indices).take(encoded.indices)
