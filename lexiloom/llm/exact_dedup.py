"""Exact document deduplication that shuffles only about two bytes per unique document.

Implements the fingerprint exchange from Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental
Big Data Problems" (2013):

1. Each *sender* (an input partition) sorts short hashes of its texts and sends each *owner* the Golomb-coded
   fingerprints in that owner's hash range.
2. Each owner responds to every message with a bitmap of the fingerprints it received more than once.
3. The senders rescan their texts. A text whose fingerprint had no collision is unique and is not shuffled.
4. Only the remaining texts, the candidate duplicates (*suspects*), are shuffled and compared byte by byte.

Messages and responses are stored in the shared checkpoint directory, so any task can be retried. A text remains a
candidate unless its sender can prove it unique, so the result is exact even if the second scan is partitioned
differently.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.llm import golomb
from lexiloom.llm.batches import Batches, lengths_to_offsets, rebatch_by_bytes
from lexiloom.llm.columns import text_or_empty
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, new_scratch_location
from lexiloom.runtime.task_files import resolve_filesystem

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")

_MESSAGE = "sender long, owner long, code binary"
_ANSWER = "sender long, owner long, bitmap binary"
_ROWS_WORTH_AN_OWNER = 4096
# A group is heavy (skewed) if it holds more than 1 / _HEAVY_GROUPS of all rows, so there are fewer heavy groups than this.
_HEAVY_GROUPS = 10_000


@dataclass(frozen=True)
class Exchange:
    """Tuning options for the fingerprint exchange; none of them affect the result.

    Fingerprints use ``spare_bits`` more bits than are needed to index the rows, giving a false positive rate of about
    1 in 2 ** ``spare_bits``. A partition with more than ``sender_rows`` rows is split into multiple senders, and each
    owner receives at most about ``owner_rows`` fingerprints.
    """

    spare_bits: int = 10
    sender_rows: int = 1 << 20
    owner_rows: int = 1 << 21

    def __post_init__(self) -> None:
        if not 0 <= self.spare_bits <= 20 or min(self.sender_rows, self.owner_rows) < 1:
            raise ValueError(
                "spare_bits must be from 0 to 20, and the other settings positive"
            )


@dataclass(frozen=True)
class _FingerprintPartitioner:
    """Assigns ``width`` consecutive fingerprints to each of the ``owners``, and up to ``sender_rows`` rows to a sender."""

    owners: int
    width: int
    sender_rows: int

    def fingerprints(self, texts: Sequence[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
        )
        return (hashes % np.uint64(self.owners * self.width)).astype(np.int64)


def find_exact_duplicate_groups(
    docs: DataFrame, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ASCII lower-casing. Exactly one row per duplicate group is
    ``kept``: the one with the largest ``doc_id`` (nulls sort lowest), which is reported as ``keep_id``. Fully identical
    rows each count towards the group size, and only one of them is kept.

    Null text is treated as empty, and texts are compared in full regardless of length. Empty input gives empty output.
    Only ``doc_id`` and ``text`` are read. They are scanned twice, so they must be deterministic.
    """
    return _with_dedup_results(
        docs.select("doc_id", text_or_empty().alias("text")), exchange
    ).select("doc_id", *RESULTS)


def drop_exact_duplicates(
    docs: DataFrame, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicate_groups``, with their original text and all other columns, however named."""
    wrapped_df = docs.select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    return _with_dedup_results(wrapped_df, exchange).filter("kept").select("row.*")


def _with_dedup_results(rows: DataFrame, exchange: Exchange) -> DataFrame:
    """Replace the ``text`` column with the ``RESULTS`` columns."""
    count = rows.count()
    flagged_df = _flag_candidate_duplicates(rows, count, exchange)
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    unique_df = (
        flagged_df.filter(F.col("suspect").isNull())
        .drop("suspect")
        .withColumns(singleton_cols)
    )
    return unique_df.unionByName(
        _verify(flagged_df.filter(F.col("suspect").isNotNull()), count)
    )


def _flag_candidate_duplicates(
    rows: DataFrame, count: int, exchange: Exchange
) -> DataFrame:
    """Replace ``text`` with its digest and a ``suspect`` column holding its normalised bytes, or null if proven unique."""
    spark = rows.sparkSession
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, count // _ROWS_WORTH_AN_OWNER
    )
    num_owners = max(math.ceil(count / exchange.owner_rows), min_parallelism, 1)
    partitioner = _FingerprintPartitioner(
        num_owners,
        max((count << exchange.spare_bits) // num_owners, 1),
        exchange.sender_rows,
    )

    exchange_dir = new_scratch_location(spark)
    _exchange(rows.select("text"), partitioner, exchange_dir)
    schema = (
        rows.drop("text").schema.add("text_sha256", "string").add("suspect", "binary")
    )
    marked_df = rows.mapInArrow(
        partial(_mark_candidates, ranges=partitioner, mail=exchange_dir.uri), schema
    )
    flagged_df = materialize(
        marked_df.withColumn("serial", F.monotonically_increasing_id())
    )
    exchange_dir.remove()
    return flagged_df


def _exchange(
    texts: DataFrame, ranges: _FingerprintPartitioner, mail: Location
) -> None:
    """Write the fingerprint messages and the owners' responses under ``mail``, each partitioned by sender."""
    messages_uri = (mail / "messages").uri
    responses_uri = (mail / "answers").uri
    texts.mapInArrow(
        partial(_send_fingerprints, ranges=ranges), _MESSAGE
    ).write.parquet(messages_uri, partitionBy="sender")
    messages_df = texts.sparkSession.read.schema(_MESSAGE).parquet(messages_uri)
    responses_df = messages_df.groupBy("owner").applyInArrow(
        _build_collision_bitmaps, _ANSWER
    )
    responses_df.repartition("sender").write.parquet(
        responses_uri, partitionBy="sender"
    )


def _verify(suspects: DataFrame, count: int) -> DataFrame:
    """Group candidate duplicates by their exact bytes and join the group results back onto each row.

    Partial aggregation first combines equal texts within each task. Heavy groups are then broadcast, so their rows are
    never shuffled.
    """
    by_content = suspects.groupBy("text_sha256", "suspect")
    groups_df = by_content.agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "serial")).alias("keeper"),
    )
    groups_df = materialize(groups_df.drop("suspect"))
    members_df = suspects.drop("suspect")
    is_heavy = F.col("group_size") > count // _HEAVY_GROUPS
    heavy_groups_df = F.broadcast(groups_df.filter(is_heavy))
    light_members_df = members_df.join(
        heavy_groups_df, "text_sha256", "left_anti"
    ).join(groups_df.filter(~is_heavy), "text_sha256")
    joined_df = members_df.join(heavy_groups_df, "text_sha256").unionByName(
        light_members_df
    )
    result_cols = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": F.col("serial") == F.col("keeper.serial"),
    }
    return joined_df.withColumns(result_cols).drop("keeper")


def _send_fingerprints(batches: Batches, ranges: _FingerprintPartitioner) -> Batches:
    for sender, blocks in _group_by_sender(batches, ranges.sender_rows):
        fingerprints = np.sort(
            np.concatenate(
                [ranges.fingerprints(_normalise_texts(block)) for block in blocks]
            )
        )
        # Send at most two copies of each fingerprint, which is enough for the owner to detect a collision.
        fingerprints = np.delete(
            fingerprints, np.flatnonzero(fingerprints[2:] == fingerprints[:-2])
        )
        owners, starts = np.unique(fingerprints // ranges.width, return_index=True)
        encoded = [
            golomb.encode(part % ranges.width)
            for part in np.split(fingerprints, starts[1:])
        ]
        yield pa.record_batch(
            {"sender": np.full(len(owners), sender), "owner": owners, "code": encoded}
        )


def _build_collision_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    collision_masks = np.split(
        (counts > 1)[inverse], lengths_to_offsets(list(map(len, decoded)))[1:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in collision_masks])
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _mark_candidates(
    batches: Batches, ranges: _FingerprintPartitioner, mail: str
) -> Batches:
    for sender, blocks in _group_by_sender(batches, ranges.sender_rows):
        # Append a sentinel larger than any fingerprint so that searchsorted always returns a valid index.
        unique_fingerprints = np.concatenate(
            [
                *_read_unique_fingerprints(mail, sender, ranges),
                [ranges.owners * ranges.width],
            ]
        )
        for block in blocks:
            texts = _normalise_texts(block)
            fingerprints = ranges.fingerprints(texts)
            is_unique = (
                unique_fingerprints[unique_fingerprints.searchsorted(fingerprints)]
                == fingerprints
            )
            digests = pa.array([hashlib.sha256(text).hexdigest() for text in texts])
            with_digests = block.drop_columns("text").append_column(
                "text_sha256", digests
            )
            yield with_digests.append_column(
                "suspect", pa.array(texts, pa.binary(), mask=is_unique)
            )


def _read_unique_fingerprints(
    mail: str, sender: int, ranges: _FingerprintPartitioner
) -> Iterator[np.ndarray]:
    """Yield the sender's fingerprints that had no collision, in ascending order."""
    encoded_by_owner = _read_messages(f"{mail}/messages/sender={sender}", "code")
    for owner, bitmap in sorted(
        _read_messages(f"{mail}/answers/sender={sender}", "bitmap").items()
    ):
        fingerprints = owner * ranges.width + golomb.decode(encoded_by_owner[owner])
        yield fingerprints[
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(fingerprints)) == 0
        ]


def _read_messages(directory: str, column: str) -> dict[int, bytes]:
    """Return a sender's messages or responses keyed by owner; empty if the sender had no rows in the first scan."""
    filesystem, path = resolve_filesystem(directory)
    payloads_by_owner = {}
    for file in filesystem.get_file_info(
        pyarrow.fs.FileSelector(path, allow_not_found=True)
    ):
        if file.extension == "parquet":
            with filesystem.open_input_file(file.path) as source:
                table = pq.ParquetFile(source).read(use_threads=False)
            payloads_by_owner.update(
                zip(table["owner"].to_pylist(), table[column].to_pylist())
            )
    return payloads_by_owner


def _group_by_sender(
    batches: Batches, sender_rows: int
) -> Iterator[tuple[int, Batches]]:
    """Split the task's rows into chunks of ``sender_rows``, each with a sender ID that is unique across all tasks."""

    def assign_sender_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_id = TaskContext.get().partitionId() << 32
        rows_seen = 0
        for block in rebatch_by_bytes(batches, "text"):
            while len(chunk := block[: sender_rows - rows_seen % sender_rows]):
                yield base_id + rows_seen // sender_rows, chunk
                block = block[len(chunk) :]
                rows_seen = rows_seen + len(chunk)

    return (
        (sender, map(itemgetter(1), chunks))
        for sender, chunks in groupby(assign_sender_ids(), itemgetter(0))
    )


def _normalise_texts(block: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(block["text"]).cast(pa.binary()).to_pylist()
