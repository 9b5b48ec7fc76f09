"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

Only the histogram of piece lengths is collected to the driver. ``packing_plan`` converts it into packing patterns,
and each piece is assigned to a pattern slot by its rank among pieces of the same length.
"""

import os
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.batches import (
    Batches,
    expand_ranges,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from lexiloom.llm.packing_plan import Pattern, plan_sequences
from lexiloom.llm.token_ids import TextEncoder
from lexiloom.operators.ranking import with_row_number
from lexiloom.runtime.scratch import materialize, release

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 token ids).
    Only documents longer than ``capacity`` are split, and every piece except the first is full. The tokenizer
    defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    Null or empty text produces one piece containing only ``end_id``. Rows are processed independently, including
    those with null or duplicate ids. Empty input returns an empty DataFrame. Only ``doc_id`` and ``text`` are read.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    tokenize = partial(
        _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
    )
    text_df = docs.select(F.col("doc_id").cast("long"), "text")
    return text_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using a near-minimal number of sequences.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are interchangeable, so ties are broken
    arbitrarily, and duplicate rows each get their own slot. Empty input returns an empty DataFrame. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    staged_df = pieces_df.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("piece")
    )
    staged_df = materialize(
        staged_df.withColumn("arrival", F.monotonically_increasing_id())
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in staged_df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    ranked_df = with_row_number(staged_df, "rank", ["arrival"], ["length"])
    release(staged_df)
    slots_df = F.broadcast(
        pieces_df.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(counts))
        )
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    sequence_id = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    return assigned_df.select("piece.*", sequence_id.alias("sequence_id"), "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids")))
    ).alias("pieces")
    columns = F.unhex(F.array_join("pieces.ids", "")), "pieces.doc_id", "pieces.offset"
    sequences_df = (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *columns)
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Map each pattern slot to the range of piece ranks assigned to it.

    The table size is bounded by the sequence capacity, regardless of corpus size.
    """
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, repeats in sorted(plan.items()):
        for length, offset in zip(pattern, lengths_to_offsets(pattern)):
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    assigned_counts[length] + repeats,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += repeats
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns), ["length", "first_rank", "last_rank", "first_sequence", "offset"]
    )


def _tokenize_batches(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    encode = None
    for batch in rebatch_by_bytes(batches, "text"):
        encode = encode or TextEncoder(definition.value)
        ids, doc_offsets = encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = doc_lengths[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
