"""Exact substring deduplication: find and remove every repeated passage in a corpus using suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of one text. Equal windows must land in the same suffix array, so
they are partitioned by *anchor* (minimizer), the smallest hash of a window's fixed-length substrings. Adjacent windows
usually share an anchor and are shuffled together as a *fragment*. Identical fragments are counted and deduplicated.
Unless the count alone determines the result, all fragments with the same anchor go to one shard, whose suffix array
and longest common prefix (LCP) array identify the repeated windows.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.batches import Batches, lengths_to_offsets, rebatch_by_bytes
from lexiloom.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from lexiloom.llm.induced_sort import MAX_COMMON_PREFIX, sort_suffixes
from lexiloom.llm.shingles import word_hashes
from lexiloom.llm.spill import (
    SpillQueue,
    SpillSpace,
    SpillableArray,
    make_keyed_records,
)
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.scratch import materialize, release, new_scratch_location

# The odd 64-bit number nearest to 2**64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_HASHED_AT_ONCE = 1 << 20
_PLACES_AT_ONCE = 1 << 15
_SMALLEST_SHARD = 64 << 10
_WORD_CODE = np.dtype("<u2")
_PLACE_COLUMNS = {
    "source": "binary",
    "copies": "long",
    "start": "long",
    "anchor": "long",
    "length": "long",
    "digest": "binary",
    "periodic": "boolean",
}


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings for the search. Only ``min_bytes`` affects the result.

    A shard holds about ``shard_bytes`` of text. Sorting it needs roughly 50 times that much space, of which
    ``memory_bytes`` stay in memory and the rest spills to the shared checkpoint directory. If an anchor has more
    than ``max_variants`` distinct fragments, they are split again using longer anchors.
    """

    min_bytes: int = 400
    shard_bytes: int = 2 << 20
    memory_bytes: int = 128 << 20
    max_variants: int = 2048

    def __post_init__(self) -> None:
        if not 8 <= self.min_bytes <= MAX_COMMON_PREFIX or self.max_variants < 1:
            raise ValueError(
                f"min_bytes must be from 8 to {MAX_COMMON_PREFIX}, and max_variants positive"
            )

    def anchor_lengths(self) -> list[int]:
        """Return the anchor lengths in ascending order. The last covers the whole window, so it has no variants."""
        return sorted({max(self.min_bytes * tenths // 10, 8) for tenths in (3, 9, 10)})


@dataclass(frozen=True)
class PassageThreshold:
    """A predicate for ``remove_repeats`` that accepts spans of at least ``min_bytes`` bytes or ``min_words`` words."""

    min_bytes: int
    min_words: int

    def __call__(self, span: bytes) -> bool:
        return len(span) >= self.min_bytes or len(span.split()) >= self.min_words


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges of ``text`` covered by repeated windows, and ``kept``, the remaining bytes.

    A window is repeated if it also occurs at any other position, in the same row or another. All of its occurrences
    are excluded from ``kept``, including the first.

    Null text is treated as empty, and text length is unlimited. Every row counts as an occurrence, so duplicate rows
    match each other, and ``doc_id`` may be null or non-unique. Empty input produces empty output. Existing ``spans``
    and ``kept`` columns are overwritten; all other columns pass through.
    """

    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        results = [
            (spans, b"".join(_bytes_outside_spans(data, spans)))
            for data, spans in _iter_merged_ranges(texts, ranges)
        ]
        return pa.array(
            results, pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])
        )

    annotated_df, ranges_col = _with_repeated_ranges(docs, search)
    return with_struct_fields(
        annotated_df, remove_spans(text_or_empty().cast("binary"), ranges_col)
    ).drop(ranges_col)


def report_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    min_words: int = 51,
) -> DataFrame:
    """Extend ``find_repeated_spans`` to repeated runs of ``min_words`` words, regardless of byte length or whitespace.

    Adds ``n_repeated_words``, the number of words in such runs, and removes both kinds of repeat from ``text``. Null
    text stays null. The word-level suffix array uses two bytes of each word's hash, so runs that differ in one word
    collide with probability 1 in 65,536. Edge cases are handled as in ``find_repeated_spans``.
    """

    @F.arrow_udf(
        "spans array<struct<start: long, end: long>>, kept binary, n_repeated_words long, text string"
    )
    def build_report(
        texts: pa.Array, byte_ranges: pa.Array, word_ranges: pa.Array
    ) -> pa.Array:
        def build_row(
            data: bytes | None,
            spans: list[tuple[int, int]],
            runs: list[tuple[int, int]],
        ) -> tuple:
            word_spans = (
                [word.span() for word in re.finditer(rb"\S+", data)] if runs else []
            )
            all_spans = _merge_intervals(
                [
                    *spans,
                    *(
                        (word_spans[first][0], word_spans[stop - 1][1])
                        for first, stop in runs
                    ),
                ]
            )
            remaining = None if data is None else _remaining_text(data, all_spans)
            return (
                spans,
                b"".join(_bytes_outside_spans(data or b"", spans)),
                sum(stop - first for first, stop in runs),
                remaining,
            )

        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        fields = {
            "spans": pa.list_(span_type),
            "kept": pa.binary(),
            "n_repeated_words": pa.int64(),
            "text": pa.string(),
        }
        rows = zip(
            _iter_merged_ranges(texts, byte_ranges),
            map(_merge_range_entries, word_ranges),
        )
        return pa.array(
            (build_row(*text_and_spans, runs) for text_and_spans, runs in rows),
            pa.struct(fields),
            size=len(texts),
        )

    sources_df = _build_source_texts(docs)
    range_dfs = _repeated_ranges(
        sources_df, search, search.anchor_lengths()
    ), _find_repeated_word_ranges(sources_df, search, min_words)
    annotated_df, byte_col, word_col = _join_ranges(docs, *range_dfs)
    return with_struct_fields(
        annotated_df, build_report(F.col("text").cast("binary"), byte_col, word_col)
    ).drop(byte_col, word_col)


def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    should_remove: Callable[[bytes], bool] = bool,
) -> DataFrame:
    """Remove from ``text`` each repeated span (see ``find_repeated_spans``) whose bytes satisfy ``should_remove``.

    All rows are kept. A multi-byte character split by a span boundary is dropped entirely. Null text stays null.
    """
    return _remove_ranges(*_with_repeated_ranges(docs, search), should_remove)


def remove_long_repeats(docs: DataFrame, passage: PassageThreshold) -> DataFrame:
    """Like ``remove_repeats``, but only for passages that meet the ``passage`` threshold and repeat in full.

    Shorter repeats are kept, even when they are adjacent.
    """
    # The shortest run of min_words words has one byte per word and one separator between words.
    search = RepeatSearchConfig(
        min_bytes=min(passage.min_bytes, 2 * passage.min_words - 1)
    )
    return _remove_ranges(*_with_repeated_ranges(docs, search, passage), bool)


def _remove_ranges(
    annotated_df: DataFrame, ranges: str, should_remove: Callable[[bytes], bool]
) -> DataFrame:
    def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> str:
        return _remaining_text(
            data,
            [(start, end) for start, end in spans if should_remove(data[start:end])],
        )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_spans(data, spans)
                for data, spans in _iter_merged_ranges(texts, ranges)
            ],
            pa.string(),
        )

    has_repeats = F.col(ranges).isNotNull()
    text = remove_spans_udf(
        F.when(has_repeats, F.col("text")).otherwise("").cast("binary"), ranges
    )
    return annotated_df.withColumn(
        "text", F.when(has_repeats, text).otherwise(F.col("text"))
    ).drop(ranges)


def _with_repeated_ranges(
    docs: DataFrame, search: RepeatSearchConfig, passage: PassageThreshold | None = None
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added column of repeated ranges, and the name of that column."""
    texts = _build_source_texts(docs)
    ranges_df = _repeated_ranges(texts, search, search.anchor_lengths())
    if passage:
        ranges_df = _narrow_to_long_passages(texts, ranges_df, passage)
    return _join_ranges(docs, ranges_df)


def _source_key() -> Column:
    """Build a document's join key. ``doc_id`` serves only as a salt, to spread copies of one text across tasks."""
    return F.unhex(
        F.md5(
            F.concat(F.xxhash64("doc_id").cast("string"), F.lit(":"), text_or_empty())
        )
    )


def _build_source_texts(docs: DataFrame) -> DataFrame:
    columns = _source_key(), text_or_empty().cast("binary"), F.lit(1).cast("long")
    return docs.select(*columns).toDF("source", "data", "copies")


def _join_ranges(
    docs: DataFrame, *range_dfs: DataFrame
) -> tuple[DataFrame, *tuple[str, ...]]:
    """Left-join each ranges table to ``docs``, and return the result and new column names. The joins share one shuffle."""
    key_col = unique_column_name(docs, "source")
    range_cols = []
    annotated_df = docs.withColumn(key_col, _source_key())
    for ranges_df in range_dfs:
        range_cols.append(unique_column_name(annotated_df, "ranges"))
        annotated_df = annotated_df.join(
            ranges_df.toDF(key_col, range_cols[-1]), key_col, "left"
        )
    return annotated_df.drop(key_col), *range_cols


def _find_repeated_word_ranges(
    texts: DataFrame, search: RepeatSearchConfig, length: int
) -> DataFrame:
    """Return each ``source`` with repeated runs of ``length`` words, and the ``entries`` covering them as word offsets."""
    code_size = _WORD_CODE.itemsize
    encoded_df = materialize(texts.mapInArrow(_encode_words, texts.schema))
    search = replace(search, min_bytes=code_size * length)
    ranges_df = _repeated_ranges(encoded_df, search, search.anchor_lengths())
    release(encoded_df)
    # A window that starts in the middle of a word's code contains one complete word too few.
    word_bounds = {
        "start": F.ceil(F.col("start") / code_size),
        "end": F.floor(F.col("end") / code_size),
    }
    runs_df = ranges_df.select("source", F.inline("entries")).withColumns(word_bounds)
    return _collect_by_source(
        runs_df.filter(F.col("end") - F.col("start") >= length), "start", "end"
    )


def _encode_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "data"):
        hashes, offsets = word_hashes(batch["data"].view(pa.string()))
        buffers = map(
            pa.py_buffer,
            (
                np.array(offsets, np.int32) * _WORD_CODE.itemsize,
                hashes.astype(_WORD_CODE),
            ),
        )
        yield batch.set_column(
            1, "data", pa.Array.from_buffers(pa.binary(), len(batch), [None, *buffers])
        )


def _narrow_to_long_passages(
    texts: DataFrame, candidates_df: DataFrame, passage: PassageThreshold
) -> DataFrame:
    """Narrow candidate ranges to passages that repeat in full. The short-window candidates contain all such passages."""
    annotated_df = texts.join(candidates_df, "source").select(
        "source", "data", "entries"
    )
    spans_df = annotated_df.mapInArrow(
        partial(_extract_long_spans, passage=passage),
        "origin binary, at long, data binary",
    )
    span_key = F.unhex(
        F.md5(F.concat("origin", F.col("at").cast("string").cast("binary")))
    )
    spans_df = materialize(
        spans_df.withColumns({"source": span_key, "copies": F.lit(1).cast("long")})
    )
    span_texts_df = spans_df.select("source", "data", "copies")
    search = RepeatSearchConfig(min_bytes=passage.min_bytes)
    byte_repeats_df = _repeated_ranges(span_texts_df, search, search.anchor_lengths())
    extract_ngrams = partial(_extract_word_ngrams, length=passage.min_words)
    ngrams_df = materialize(
        span_texts_df.mapInArrow(
            extract_ngrams, "source binary, start long, end long, run long"
        )
    )
    word_repeats_df = join_lookup(
        ngrams_df,
        ngrams_df.groupBy("run").count().filter("count > 1"),
        ["run"],
        "left_semi",
    ).drop("run")
    relative_df = (
        byte_repeats_df.select("source", F.inline("entries"))
        .union(word_repeats_df)
        .join(spans_df.drop("data"), "source")
    )
    absolute_df = relative_df.select(
        "origin", F.col("at") + F.col("start"), F.col("at") + F.col("end")
    )
    ranges_df = materialize(
        _collect_by_source(absolute_df.toDF("source", "start", "end"), "start", "end")
    )
    release(candidates_df, spans_df, byte_repeats_df, ngrams_df)
    return ranges_df


def _extract_long_spans(batches: Batches, passage: PassageThreshold) -> Batches:
    for batch in rebatch_by_bytes(batches, "data"):
        rows = zip(
            batch["source"].to_pylist(),
            _iter_merged_ranges(batch["data"], batch["entries"]),
        )
        spans = (
            (source, start, data[start:end])
            for source, (data, ranges) in rows
            for start, end in ranges
        )
        if long_spans := [span for span in spans if passage(span[2])]:
            yield pa.record_batch(
                list(map(pa.array, zip(*long_spans))), ["origin", "at", "data"]
            )


def _extract_word_ngrams(batches: Batches, length: int) -> Batches:
    """Yield the byte range and hash of each n-gram of ``length`` words.

    A repeat may start or end mid-word, so the first and last words contribute only one byte each to the hash.
    """
    for batch in rebatch_by_bytes(batches, "data"):
        for source, data in zip(batch["source"].to_pylist(), batch["data"].to_pylist()):
            word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
            ngrams = [
                (
                    source,
                    first[0],
                    last[1],
                    xxhash.xxh3_64_intdigest(data[first[1] - 1 : last[0] + 1])
                    - (1 << 63),
                )
                for first, last in zip(word_spans, word_spans[length - 1 :])
            ]
            if ngrams:
                yield pa.record_batch(
                    list(map(pa.array, zip(*ngrams))), ["source", "start", "end", "run"]
                )


def _repeated_ranges(
    texts: DataFrame, search: RepeatSearchConfig, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return each ``source`` with repeated windows, and the ``entries`` covering them as possibly overlapping byte ranges.

    Each row of ``texts`` holds its bytes in ``data`` and represents ``copies`` occurrences.
    """
    candidates_df = _find_candidate_locations(
        texts, search.min_bytes, anchor_lengths[0]
    )
    variants_df = materialize(_deduplicate_fragments(candidates_df))
    unresolved_df = variants_df.filter("variants > 1 or copies = 1")
    fragments_df = materialize(_fetch_fragment_bytes(texts, unresolved_df))
    is_skewed = (F.col("variants") > search.max_variants) & F.lit(
        len(anchor_lengths) > 1
    )
    byte_totals = (
        F.sum(F.when(condition, F.col("length")))
        for condition in (~is_skewed, is_skewed)
    )
    bytes_to_sort, bytes_to_split = unresolved_df.agg(*byte_totals).first()

    repeats_df = variants_df.filter("copies > 1").select(
        "digest", F.lit(0).alias("start"), F.col("length").alias("end")
    )
    if bytes_to_sort:
        repeats_df = repeats_df.union(
            _find_repeats_by_shard(
                fragments_df.filter(~is_skewed), bytes_to_sort, search
            )
        )
    if bytes_to_split:
        skewed_df = fragments_df.filter(is_skewed).select(
            F.col("digest").alias("source"), "data", "copies"
        )
        skewed_ranges_df = _repeated_ranges(skewed_df, search, anchor_lengths[1:])
        repeats_df = repeats_df.union(
            skewed_ranges_df.select("source", F.inline("entries"))
        )

    relative_df = candidates_df.select(
        "source", "digest", F.col("start").alias("at")
    ).join(repeats_df, "digest")
    absolute_df = relative_df.withColumns(
        {bound: F.col("at") + F.col(bound) for bound in ("start", "end")}
    )
    ranges_df = materialize(_collect_by_source(absolute_df, "start", "end"))
    release(candidates_df, variants_df, fragments_df)
    return ranges_df


def _find_candidate_locations(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Locate the fragments that may contain a repeated window: those that share an anchor or are periodic."""
    split_fragments = partial(
        _split_into_fragments, window=window, anchor_length=anchor_length
    )
    locations_df = materialize(
        texts.mapInArrow(
            split_fragments, ", ".join(map(" ".join, _PLACE_COLUMNS.items()))
        )
    )
    may_repeat = (F.sum("copies") > 1) | F.some("periodic")
    anchors_df = (
        locations_df.groupBy("anchor")
        .agg(may_repeat.alias("may_repeat"))
        .filter("may_repeat")
        .select("anchor")
    )
    candidates_df = materialize(
        join_lookup(locations_df, anchors_df, ["anchor"], "left_semi")
    )
    release(locations_df)
    return candidates_df


def _deduplicate_fragments(locations_df: DataFrame) -> DataFrame:
    """Return distinct fragments with their total ``copies``, ``first`` location and number of ``variants`` per anchor."""
    distinct_df = locations_df.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("source", "start")).alias("first"),
    )
    return with_group_aggregates(
        distinct_df, distinct_df, ["anchor"], variants=F.count("*")
    )


def _collect_by_source(rows: DataFrame, *fields: str) -> DataFrame:
    """Collect distinct ``fields`` structs into one array per source. Array size is bounded by the source's text length."""
    return rows.groupBy("source").agg(F.collect_set(F.struct(*fields)).alias("entries"))


def _fetch_fragment_bytes(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Read the bytes of each distinct fragment from its first occurrence."""
    fields = ["anchor", "digest", "copies", "variants"]
    locations_df = _collect_by_source(
        variants.select("first.*", "length", *fields), "start", "length", *fields
    )
    entries_df = (
        texts.select("source", "data")
        .join(locations_df, "source")
        .select("data", F.inline("entries"))
    )
    # Deduplicate, because duplicate input rows would each emit the same fragment.
    return entries_df.select(
        *fields, F.substr("data", F.col("start") + 1, "length").alias("data")
    ).distinct()


def _find_repeats_by_shard(
    fragments_df: DataFrame, total_bytes: int, search: RepeatSearchConfig
) -> DataFrame:
    spark = fragments_df.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _SMALLEST_SHARD
    )
    sharded_df = fragments_df.repartition(
        max(math.ceil(total_bytes / search.shard_bytes), min_partitions), "anchor"
    )
    scan = partial(
        _scan_shard, search=search, spill_uri=new_scratch_location(spark).uri
    )
    return sharded_df.select("digest", "copies", "data").mapInArrow(
        scan, "digest binary, start long, end long"
    )


def _split_into_fragments(batches: Batches, window: int, anchor_length: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "data"):
        locations = (
            (row_index, start, anchor, *_describe(data[start:end], window))
            for row_index, data in enumerate(batch["data"].to_pylist())
            for start, end, anchor in _iter_fragment_bounds(data, window, anchor_length)
        )
        while chunk := list(islice(locations, _PLACES_AT_ONCE)):
            row_indexes, *columns = map(pa.array, zip(*chunk))
            source_columns = (
                batch.select(["source", "copies"]).take(row_indexes).columns
            )
            yield pa.record_batch([*source_columns, *columns], list(_PLACE_COLUMNS))


def _describe(fragment: bytes, window: int) -> tuple[int, bytes, bool]:
    """Return the fragment's length, its digest, and whether it may be periodic.

    Two of its windows can be equal only if the bytes common to all its windows occur again in the fragment.
    """
    last_start = len(fragment) - window
    return (
        len(fragment),
        xxhash.xxh3_128_digest(fragment),
        fragment.find(fragment[last_start:window], last_start + 1) >= 0,
    )


def _iter_fragment_bounds(
    data: bytes, window: int, anchor_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and anchor of each fragment. Every window of ``data`` belongs to exactly one fragment."""
    hashes_per_window = window - anchor_length + 1
    for offset in range(0, len(data) - window + 1, _HASHED_AT_ONCE):
        chunk = data[offset : offset + _HASHED_AT_ONCE + window - 1]
        hashes = _widen_rolling_aggregate(
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)),
            8,
            anchor_length,
            _combine_hashes,
        )
        hashes = (hashes * _MIXER).view(np.int64)
        anchors = _widen_rolling_aggregate(hashes, 1, hashes_per_window, np.minimum)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, stop, anchor in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            # Periodic text has long runs of one anchor. Splitting where the anchor recurs yields identical fragments.
            while stop - start > hashes_per_window:
                split_at = (
                    start
                    + 1
                    + int(
                        np.flatnonzero(
                            hashes[start + 1 : start + 1 + hashes_per_window] == anchor
                        )[-1]
                    )
                )
                yield offset + start, offset + split_at + window - 1, anchor
                start = split_at
            yield offset + start, offset + stop + window - 1, anchor


def _widen_rolling_aggregate(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` elements by repeated doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MIXER
    mixed ^= mixed >> np.uint64(29)
    return mixed + right


def _scan_shard(
    batches: Batches, search: RepeatSearchConfig, spill_uri: str
) -> Batches:
    """Yield the byte ranges of a shard's fragments covered by windows that occur more than once in the shard."""
    with SpillSpace(spill_uri, search.memory_bytes) as space:
        text, digests, lengths, is_single_copy = (
            SpillableArray(space, np.uint8),
            [],
            [],
            [],
        )
        for batch in rebatch_by_bytes(batches, "data"):
            fragments = batch["data"].to_pylist()
            # The separator limits the length of runs of one byte value. Windows that contain it are never counted.
            text.append(np.frombuffer(b"\xff".join([*fragments, b""]), np.uint8))
            digests += batch["digest"].to_pylist()
            lengths += [len(fragment) + 1 for fragment in fragments]
            is_single_copy.append(batch["copies"].to_numpy() == 1)
        if not digests:
            return
        offsets, digests, is_single_copy = (
            lengths_to_offsets(lengths),
            pa.array(digests),
            np.concatenate(is_single_copy),
        )
        for positions in _find_repeated_positions(text, offsets, search.min_bytes):
            breaks = np.flatnonzero(np.diff(positions) > 1)
            run_starts, run_ends = (
                positions[np.append(0, breaks + 1)],
                positions[np.append(breaks, -1)],
            )
            fragment_ids = offsets.searchsorted(run_starts, "right") - 1
            ranges = [
                digests.take(fragment_ids),
                run_starts - offsets[fragment_ids],
                run_ends + search.min_bytes - offsets[fragment_ids],
            ]
            # Skip fragments with multiple copies: their count has already marked them as fully repeated.
            yield pa.record_batch(ranges, ["digest", "start", "end"]).filter(
                pa.array(is_single_copy[fragment_ids])
            )


def _find_repeated_positions(
    text: SpillableArray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Return the start positions of repeated windows in ascending blocks, ignoring windows that cross fragment boundaries."""
    position_queue = SpillQueue(text.space)
    last_window = np.empty((2, 0), np.int64)
    group_ids = [0]
    for block in sort_suffixes(text, window):
        # Suffixes that start with the same window are adjacent in the suffix array and form a group.
        matches_previous = block["common"] >= window
        group_ids = group_ids[-1] + np.cumsum(~matches_previous)
        grouped = np.stack([block["position"], group_ids])[
            :, matches_previous | np.append(matches_previous[1:], True)
        ]
        within_fragment = (
            grouped[0] + window < offsets[offsets.searchsorted(grouped[0], "right")]
        )
        positions, window_groups = windows = np.hstack(
            [last_window, grouped[:, within_fragment]]
        )
        pair_indexes = np.flatnonzero(window_groups[1:] == window_groups[:-1])
        position_queue.push(
            make_keyed_records(positions[np.union1d(pair_indexes, pair_indexes + 1)])
        )
        last_window = windows[:, -1:]
    return (block["key"] for block in position_queue.drain())


def _iter_merged_ranges(
    texts: pa.Array, ranges: pa.Array
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    return (
        (text.as_py(), _merge_range_entries(entries))
        for text, entries in zip(texts, ranges)
    )


def _merge_range_entries(listed: pa.ListScalar) -> list[tuple[int, int]]:
    return (
        _merge_intervals(
            zip(*(field.to_numpy().tolist() for field in listed.values.flatten()))
        )
        if listed.is_valid
        else []
    )


def _merge_intervals(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remaining_text(data: bytes, spans: list[tuple[int, int]]) -> str:
    return "".join(
        segment.decode(errors="ignore") for segment in _bytes_outside_spans(data, spans)
    )


def _bytes_outside_spans(data: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
