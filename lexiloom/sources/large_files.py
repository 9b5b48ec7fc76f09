"""Read text files of any size as numbered lines, in parallel byte-range splits and without shuffling the text.

Each line belongs to the split it starts in, so a task reads past the end of its split to complete the last line.
The first pass counts the lines per split. Running totals of those counts give each split's first line number, and the
second pass emits the lines.

Spark's text reader exposes neither byte offsets nor line terminators, so tasks read their byte ranges through
PyArrow. This supports local and mounted directories, HDFS, S3 and Google Cloud Storage.
"""

import math
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.operators.lines import with_running_totals
from lexiloom.runtime.scratch import materialize, resolve_output_location
from lexiloom.runtime.task_files import resolve_filesystem
from lexiloom.sources.inputs import InputError
from lexiloom.sources.tables import Table

SPLIT_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]

_LF, _CR = b"\n\r"
_LINE_BREAK_PATTERN = re.compile(rb"[\r\n]")
_READ_AHEAD_BYTES = 64 << 10
_TASK_BYTES = 128 << 20
_LINES_PER_BATCH = 50_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list non-empty files as ``book`` (the file name without '.txt'), ``path`` and ``length``."""
    files = spark.read.load(str(directory), "binaryFile", recursiveFileLookup=True)
    return files.select(
        F.regexp_extract("path", r"([^/]*?)(?:\.txt)?\z", 1).alias("book"),
        "path",
        "length",
    )


def read_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the listed UTF-8 files into rows of ``book``, ``linenumber`` (1-based), ``byte_offset`` and ``text``.

    CRLF, LF and CR all terminate a line, and a trailing terminator does not add an empty line. A byte order mark is
    stripped from the first line, and invalid bytes are replaced with U+FFFD. ``split_bytes`` does not affect the
    result, even if a split boundary falls inside a character or a CRLF. Each task holds one split and one line in
    memory at a time. The files must not be modified during the read.
    """
    if split_bytes < 1:
        raise ValueError(f"a piece needs at least one byte, got {split_bytes}")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        math.ceil(total_bytes / max(split_bytes, _TASK_BYTES)),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.filter("length > 0").withColumn("start", split_starts)
    splits = splits.select(
        "book",
        "path",
        "start",
        F.least(F.col("start") + split_bytes, "length").alias("end"),
    )
    line_counts = splits.repartition(num_tasks).mapInArrow(
        _count_lines, f"{splits.schema.toNullable().toDDL()}, lines long"
    )
    numbered_splits = with_running_totals(
        materialize(line_counts.filter("lines > 0")),
        "path",
        "start",
        {"last_line": F.col("lines")},
    )
    schema = "book string, linenumber long, byte_offset long, text binary"
    lines = numbered_splits.repartition(num_tasks).mapInArrow(_extract_lines, schema)
    text = F.make_valid_utf8(F.col("text").cast("string"))
    text_without_bom = F.regexp_replace(text, r"\A\uFEFF", "")
    return lines.withColumn(
        "text", F.when(F.col("linenumber") == 1, text_without_bom).otherwise(text)
    )


def write_book_lines(
    files: DataFrame, output_dir: str | None = None, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Write the output of ``read_lines`` to ``book_lines``, the input table for book analyses, and return it.

    Raises ``InputError`` if two files have the same title, because their lines would be interleaved.
    """
    files = materialize(files)
    if duplicate := files.groupBy("book").count().filter("count > 1").first():
        raise InputError(
            f"{duplicate['count']} files have the title {duplicate.book!r}"
        )
    lines = read_lines(files, split_bytes).withColumnRenamed("linenumber", "line_pos")
    stored_lines = Table(
        resolve_output_location(files.sparkSession, output_dir) / "book_lines"
    ).replace(lines)
    return stored_lines.withColumnRenamed("line_pos", "linenumber")


def _count_lines(batches: Batches) -> Batches:
    for batch in batches:
        counts = [
            len(_read_split(file, split)[1]) for file, split in _open_splits(batch)
        ]
        yield batch.append_column("lines", pa.array(counts, pa.int64()))


def _extract_lines(batches: Batches) -> Batches:
    for file, split in (
        open_split for batch in batches for open_split in _open_splits(batch)
    ):
        data, line_starts = _read_split(file, split)
        if len(line_starts) != split["lines"]:
            raise OSError(f"{split['path']} has changed while it was read")
        raw = np.frombuffer(
            (
                data
                if data[-1] in (_LF, _CR)
                else b"".join([data, *_read_rest_of_line(file)])
            ),
            np.uint8,
        )
        is_line_break = (raw == _LF) | (raw == _CR)
        offsets = np.append(line_starts, len(raw))
        offsets -= np.flatnonzero(is_line_break).searchsorted(offsets)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[~is_line_break])]
        lines = pa.table(
            {
                "linenumber": split["last_line"] + np.arange(1 - len(line_starts), 1),
                "byte_offset": split["start"] + line_starts,
                "text": pa.Array.from_buffers(
                    pa.large_binary(), len(line_starts), buffers
                ).cast(pa.binary()),
            }
        )
        for line_batch in lines.to_batches(_LINES_PER_BATCH):
            yield line_batch.add_column(
                0,
                "book",
                pa.repeat(pa.scalar(split["book"], pa.string()), len(line_batch)),
            )


def _open_splits(splits: pa.RecordBatch) -> Iterator[tuple[pa.NativeFile, dict]]:
    for split in splits.to_pylist():
        filesystem, path = resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            yield file, split


def _read_split(file: pa.NativeFile, split: dict) -> tuple[bytes, np.ndarray]:
    """Return a split's bytes and the relative offsets of its line starts, each detected from the preceding byte."""
    file.seek(max(split["start"] - 1, 0))
    previous_byte = file.read(1) if split["start"] else b"\n"
    data = file.read(split["end"] - split["start"])
    raw = np.frombuffer(previous_byte + data, np.uint8)
    return data, np.flatnonzero(
        (raw[:-1] == _LF) | ((raw[:-1] == _CR) & (raw[1:] != _LF))
    )


def _read_rest_of_line(file: pa.NativeFile) -> Iterator[bytes]:
    while chunk := file.read(_READ_AHEAD_BYTES):
        if line_break := _LINE_BREAK_PATTERN.search(chunk):
            yield chunk[: line_break.start()]
            return
        yield chunk
