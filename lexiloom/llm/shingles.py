"""Compute 64-bit hashes of word shingles (n-grams)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    Texts are ASCII lower-cased and split on ASCII whitespace. A text with fewer than ``width`` words produces a
    single shingle of all its words. A null or blank text produces no shingles.
    """
    token_hashes, offsets = word_hashes(pc.ascii_lower(texts.fill_null("")))
    shingles = ngram_hashes(token_hashes, width)

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return ngram_hashes(token_hashes[start:stop], max(stop - start, 1))
        sorted_hashes = np.sort(shingles[start : stop - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return list(map(get_distinct_shingles, offsets, offsets[1:]))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return a flat array of all word hashes and the ``len(texts) + 1`` offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    non_empty_idx = np.flatnonzero(pc.binary_length(word_lists.flatten()).to_numpy())
    return (
        hashes[encoded.indices.to_numpy()[non_empty_idx]],
        non_empty_idx.searchsorted(word_lists.offsets.to_numpy()).tolist(),
    )


def ngram_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    n_ngrams = max(len(token_hashes) - width + 1, 0)
    hashes = token_hashes[:n_ngrams].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += token_hashes[offset : offset + n_ngrams]
    return hashes.view(np.int64)
