"""Encode texts as token IDs with a ``tokenizers`` vocabulary."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lexiloom.llm.batches import WordCache, lengths_to_offsets

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 512


class TextEncoder:
    """Batch encoder that returns the same IDs as ``Tokenizer.encode`` without special tokens.

    A byte-level BPE always has a token boundary at the last whitespace before a word and after a run of letters.
    Texts are split at these boundaries and each distinct segment is encoded once, which is several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cache = (
            WordCache(self._encode_words) if _is_plain_byte_level_bpe(config) else None
        )

        # Added tokens are matched first, so never split inside one or immediately before one.
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = np.arange(256) > 0x20
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [content[0] for content in added_tokens]
        ] = False
        self._ends_letters = np.arange(256) < 0x80
        self._ends_letters[list(b"".join(added_tokens))] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and their ``len(texts) + 1`` offsets. Null texts are treated as empty."""
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        if not self._cache:
            ids = self._encode_whole(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        _, text_offsets, data = texts.buffers()
        text_offsets = np.frombuffer(text_offsets, np.int64, len(texts) + 1)
        raw_bytes = np.frombuffer(data, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(raw_bytes) + 1, bool)
        is_letter = (raw_bytes | 0x20) - ord("a") < 26
        after_letters = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[after_letters] = self._ends_letters[raw_bytes[after_letters]]
        spaces = np.flatnonzero((raw_bytes[:-1] == 0x20) | (raw_bytes[:-1] == 0x0A))
        is_boundary[spaces[self._starts_word[raw_bytes[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._cache(
            pa.LargeStringArray.from_buffers(
                len(boundaries) - 1, pa.py_buffer(boundaries), data
            )
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(text_offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [encoding.ids for (encoding,) in encodings], pa.large_list(pa.uint32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode segments, batching those that start at a whitespace boundary and splitting the IDs by byte length."""
        prefixes = pc.binary_slice(words.cast(pa.large_binary()), 0, 2)
        safe_prefixes = [
            bytes([space, lead])
            for space in b" \n"
            for lead in np.flatnonzero(self._starts_word)
        ]
        joinable = pc.is_in(
            prefixes, pa.array(safe_prefixes, pa.large_binary())
        ).to_numpy(zero_copy_only=False)
        batched = words.filter(joinable)
        groups = pa.LargeListArray.from_arrays(
            [*range(0, len(batched), _WORDS_PER_CALL), len(batched)], batched
        )
        ids = self._encode_whole(
            pc.binary_join(groups, pa.scalar("", pa.large_string()))
        ).flatten()
        byte_offsets = lengths_to_offsets(pc.binary_length(batched).to_numpy())
        id_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()]).searchsorted(
            byte_offsets
        )
        encoded = pa.concat_arrays(
            [
                self._encode_whole(words.filter(~joinable)),
                pa.LargeListArray.from_arrays(id_offsets, ids),
            ]
        )
        return encoded.take(
            np.where(
                joinable,
                len(words) - len(batched) + joinable.cumsum(),
                (~joinable).cumsum(),
            )
            - 1
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens have one character per input byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_bpe_options = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    added_tokens_are_plain = all(
        re.fullmatch("[!-~]+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        is_byte_level
        and "merges" in model
        and not has_bpe_options
        and not config["normalizer"]
        and added_tokens_are_plain
    )
