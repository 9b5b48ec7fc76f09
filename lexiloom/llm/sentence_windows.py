"""Extract overlapping word n-gram windows from sentences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexiloom.llm.batches import lengths_to_offsets
from lexiloom.llm.shingles import ngram_hashes, word_hashes

LONGEST_WORD = 24
WINDOW_WORDS = range(2, 5)

_WORDS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class SentenceWindows:
    """A batch of within-sentence word n-grams. Each is ``text[start:stop]``, including a leading and trailing space."""

    text: str
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def spelled(self, selection: np.ndarray) -> list[str]:
        return [
            self.text[start + 1 : stop - 1]
            for start, stop in zip(self.starts[selection], self.stops[selection])
        ]


def sentence_windows(texts: pa.Array) -> Iterator[SentenceWindows]:
    """Yield all 2- to 4-word n-grams of each sentence, normalized to lower-case letters, in batches of bounded size.

    A sentence ends at a newline or at ``.``, ``!`` or ``?`` followed by whitespace. Words longer than ``LONGEST_WORD``
    letters are skipped.
    """
    token_lists = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", ". "))
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    row_idx = pc.list_parent_indices(token_lists).to_numpy()
    ends_sentence = pc.match_substring_regex(vocabulary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[codes]
    normalized = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    hashes = np.zeros(len(normalized), np.uint64)
    hashes[lengths > 0] = word_hashes(normalized)[0]
    is_valid = ((lengths > 0) & (lengths <= LONGEST_WORD))[codes]
    codes = codes[is_valid]
    sentence_ids = (ends_sentence.cumsum() - ends_sentence + row_idx)[is_valid]
    row_idx = row_idx[is_valid]

    for offset in range(0, len(codes), _WORDS_AT_ONCE):
        batch_slice = slice(offset, offset + _WORDS_AT_ONCE + WINDOW_WORDS[-1] - 1)
        batch_codes = codes[batch_slice]
        batch_sentence_ids = sentence_ids[batch_slice]
        space_offsets = lengths_to_offsets(lengths[batch_codes] + 1)
        columns = []
        for width in WINDOW_WORDS:
            starts = np.flatnonzero(
                (batch_sentence_ids[width - 1 :] == batch_sentence_ids[: 1 - width])[
                    :_WORDS_AT_ONCE
                ]
            )
            window_hashes = ngram_hashes(hashes[batch_codes], width)[starts]
            columns.append(
                (
                    space_offsets[starts],
                    space_offsets[starts + width] + 1,
                    row_idx[batch_slice][starts],
                    window_hashes,
                )
            )
        word_list = pa.ListArray.from_arrays(
            [0, len(batch_codes)], normalized.take(batch_codes)
        )
        yield SentenceWindows(
            f" {pc.binary_join(word_list, ' ')[0].as_py()} ",
            *map(np.concatenate, zip(*columns)),
        )
