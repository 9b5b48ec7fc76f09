"""All test texts in this module are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexiloom.llm.jobs import packing
from lexiloom.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from lexiloom.llm.packing_plan import plan_sequences, solve_lp_relaxation
from lexiloom.llm.token_ids import TextEncoder
from tests.building import make_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "'",
    "'s",
    "'re",
    "a",
    "the",
    "Z",
    "é",
    "7",
    ".",
]
EDGE_CASE_FRAGMENTS += ["_", "[", "<", "<|endoftext|>", "日本", "🌱", "\0", "\x7f"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_no_gaps(pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    encode, tokenizer = encoders
    ids, offsets = encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_job_splits_correctly_and_packs_no_worse_than_best_fit(
    spark, data_dir, tokenizer
):
    pieces = packing(spark, data_dir).collect()
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert assert_no_gaps(pieces, 1024) <= brute_force.best_fit_decreasing(
        [piece.length for piece in pieces], 1024
    )


@given(st.lists(st.integers(0, 40) | st.integers(0, 10**10), min_size=1, max_size=24))
@settings(max_examples=40, deadline=None, derandomize=True)
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_lp_finds_optimum_on_best_fit_worst_case():
    counts = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert brute_force.best_fit_decreasing(np.arange(101).repeat(counts), 100) == 1100
    assert sum(solve_lp_relaxation(counts).values()) == pytest.approx(900, rel=0.01)
    assert plan_sequences(counts).total() == 900


@pytest.mark.parametrize(("shortest", "longest"), [(1, 16), (50, 130), (1, 256)])
def test_lp_solution_is_near_volume_lower_bound(shortest, longest):
    counts = np.bincount(
        np.random.default_rng(0).integers(shortest, longest, 10**6), minlength=257
    )
    lower_bound = counts @ np.arange(257) / 256
    assert sum(solve_lp_relaxation(counts).values()) == pytest.approx(
        lower_bound, rel=0.02
    )
    assert plan_sequences(counts).total() <= 1.01 * lower_bound


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (None, "d"),
        (4, " a" * 15),
        (5, " a" * 16),
    ]
    rows.append((6, generate_random_text(random.Random(0), 10_000)))
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "piece length ids"),
        capacity=16,
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "rank spread offset sequence_id first_rank"),
        16,
    )
    assert_no_gaps(packed_df.collect(), 16)
    assert collect_sorted_rows(
        packed_df.filter("doc_id in (1, 2, 4, 5)").select(
            "doc_id", "piece", "start", "length", "rank"
        )
    ) == [
        (*piece, "theirs")
        for piece in [
            (1, 0, 0, 1),
            (2, 0, 0, 1),
            (4, 0, 0, 16),
            (5, 0, 0, 1),
            (5, 1, 1, 16),
        ]
    ]
    token_counts = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        ):
            token_counts.update((doc_id, token) for token in ids.tolist())
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 2]
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, "length bigint", [(0,), (None,), (17,), (16,)]), 16)
