"""Builds the suffix array and longest common prefix (LCP) array of one shard by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). An *LMS* (leftmost
S-type) position is the start of a run of equal symbols with larger symbols on both sides. The LMS substrings, which
span consecutive LMS positions, are replaced by their ranks, and recursively suffix-sorting this reduced text orders
the LMS suffixes. One ascending and one descending sweep over a priority queue then induce the order of every other
suffix from its successor. Each queued suffix caches its preceding symbols and its known LCP bounds, so a sweep rarely
needs random access to the text.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from lexiloom.llm.spill import (
    SpillQueue,
    SpillableArray,
    make_keyed_records,
    merged,
    stacked,
)

MAX_SYMBOLS = (1 << 31) - 1
MAX_COMMON_PREFIX = 30_000

# Number of symbols a record caches on each side of its position.
_CONTEXT_LENGTH = 7
# Key layout, from high to low bits: first symbol, this flag (set on the suffixes that seed a sweep), insertion order.
_SEED_FLAG = 1 << 31
_INT64_MAX = np.iinfo(np.int64).max
_SORTED_SUFFIX_DTYPE = np.dtype([("position", np.int32), ("common", np.int32)])


def sort_suffixes(
    text: SpillableArray, cap: int, alphabet_size: int = 256
) -> Iterator[np.ndarray]:
    """Yield blocks of all suffixes in descending order, as ``position`` and ``common`` (LCP with the previous suffix).

    LCP values are clamped to ``cap``. Runs of a repeated symbol are induced one symbol at a time, so texts with very
    long runs are slow.
    """
    if len(text) > MAX_SYMBOLS or not 0 < cap <= MAX_COMMON_PREFIX:
        raise ValueError(
            f"cannot sort {len(text)} symbols with common prefixes of up to {cap}"
        )
    if not len(text):
        return
    queue = SpillQueue(text.space)
    _seed_queue(queue, text, _sort_lms_suffixes(text, cap, alphabet_size))
    queue.push(_last_suffix(text))
    induced_blocks = (
        rows.compress(rows["key"] & _SEED_FLAG == 0)
        for rows in _run_induction_sweep(queue, text, 1, cap)
    )
    l_type_suffixes = SpillableArray(text.space, _suffix_dtype(text), induced_blocks)

    queue = SpillQueue(text.space)
    _seed_queue(
        queue,
        text,
        (
            _mirror_suffixes(rows, cap)
            for rows in l_type_suffixes.blocks(backwards=True)
        ),
    )
    del l_type_suffixes
    for rows in _run_induction_sweep(queue, text, -1, cap):
        block = np.empty(len(rows), _SORTED_SUFFIX_DTYPE)
        block["position"], block["common"] = rows["position"], rows["head"]
        yield block


def _suffix_dtype(text: SpillableArray) -> np.dtype:
    """Return the dtype of a queued suffix record.

    ``head`` and ``tail`` bound the LCP with the previous and next suffix; ``run`` is the length of the leading run of
    equal symbols.
    """
    length_fields = [(name, np.int16) for name in ("head", "tail", "run", "used")]
    return np.dtype(
        [
            ("key", np.int64),
            ("position", np.int32),
            *length_fields,
            ("before", text.dtype, _CONTEXT_LENGTH),
        ],
        align=True,
    )


def _symbols_before(text: SpillableArray, positions: np.ndarray) -> np.ndarray:
    return text.take(positions - 1 - np.arange(_CONTEXT_LENGTH)[:, None]).T


def _symbols_from(text: SpillableArray, positions: np.ndarray) -> np.ndarray:
    return text.take(positions + np.arange(_CONTEXT_LENGTH)[:, None]).T


def _last_suffix(text: SpillableArray) -> np.ndarray:
    row = np.zeros(1, _suffix_dtype(text))
    position = np.array([len(text) - 1])
    row["key"], row["position"] = text.take(position).astype(np.int64) << 32, position
    row["run"], row["tail"], row["before"] = 1, 1, _symbols_before(text, position)
    return row


def _mirror_suffixes(rows: np.ndarray, cap: int) -> np.ndarray:
    """Convert suffix records for the descending sweep by negating the key symbol and moving ``head`` to ``tail``."""
    rows = rows.copy()
    rows["key"], rows["tail"], rows["head"] = (
        -(rows["key"] >> 32) << 32,
        rows["head"],
        cap,
    )
    return rows


def _seed_queue(
    queue: SpillQueue, text: SpillableArray, sorted_blocks: Iterable[np.ndarray]
) -> None:
    seeds = SpillableArray(text.space, _suffix_dtype(text))
    for rows in sorted_blocks:
        rows["key"] |= _SEED_FLAG + len(seeds) + np.arange(len(rows))
        seeds.append(rows)
    queue.push_tape(seeds)


def _run_induction_sweep(
    queue: SpillQueue, text: SpillableArray, sign: int, cap: int
) -> Iterator[np.ndarray]:
    """Yield suffixes in order with the exact LCP in ``head``, enqueuing each predecessor the sweep has not yet reached.

    Each step pops one block. Predecessors that sort within that block are merged into it instead of being enqueued.
    """
    step_minima, prev_row = _StepMinima(cap), None
    for popped in queue.drain():
        count = len(popped)
        while not (
            chains := _induce_chains(popped[:count], text, sign, step_minima.step, cap)
        ):
            count //= 2
        queue.push(popped[count:])
        induced, successors = _sort_induced(popped["key"][:count], *chains)
        num_in_block = int(induced["key"].searchsorted(popped["key"][count - 1]))
        rows = (
            merged([popped[:count], induced[:num_in_block]])
            if num_in_block
            else popped[:count]
        )

        same_bucket = induced["key"][1:] == induced["key"][:-1]
        prev_successors = np.append(-1, np.where(same_bucket, successors[:-1], -1))[
            : len(induced)
        ]
        lcp = _compute_lcp(rows, prev_row, step_minima)
        if num_in_block:
            slots = popped["key"].searchsorted(
                induced["key"][:num_in_block]
            ) + np.arange(num_in_block)
            _resolve_pending_lcp(
                lcp, slots, prev_successors[:num_in_block], successors[:num_in_block]
            )
        min_lcp_to_end = np.append(np.minimum.accumulate(lcp[::-1])[::-1], cap)
        induced["head"] = np.minimum(
            _range_minima(_build_sparse_table(lcp), prev_successors, successors) + 1,
            cap,
        )
        induced["tail"] = np.where(
            np.append(same_bucket, False), cap, min_lcp_to_end[successors + 1] + 1
        )
        queue.push(induced[num_in_block:])

        step_minima.append(lcp.min())
        prev_row, rows["head"] = rows[-1], lcp
        yield rows


def _induce_chains(
    popped: np.ndarray, text: SpillableArray, sign: int, step: int, cap: int
) -> tuple[np.ndarray, ...] | None:
    """Return all suffixes induced by a block and their successor indices, or None if they exceed the memory budget.

    Suffixes that sort within the block come first. They are indexed after the block's rows and induce further suffixes.
    """
    inside, outside, rows, offset = [], [], popped, 0
    while len(rows):
        source_indices, predecessors = _induce_predecessors(rows, text, sign, step, cap)
        in_block = predecessors["key"] < popped["key"][-1]
        inside.append(
            (predecessors.compress(in_block), offset + source_indices[in_block])
        )
        outside.append(
            (predecessors.compress(~in_block), offset + source_indices[~in_block])
        )
        rows, offset = inside[-1][0], offset + len(rows)
        if offset > len(popped) + 8 * text.space.block_rows:
            return None
    return tuple(map(stacked, zip(*inside, *outside)))


def _induce_predecessors(
    rows: np.ndarray, text: SpillableArray, sign: int, step: int, cap: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = rows["before"][np.arange(len(rows)), rows["used"]].astype(np.int64)
    keys = (sign * symbols) << 32 | step
    source_indices = np.flatnonzero((keys >= rows["key"]) & (rows["position"] > 0))
    predecessors = rows.take(source_indices)
    keys = keys[source_indices]
    predecessors["run"] = np.minimum(
        predecessors["run"] * ((keys ^ predecessors["key"]) >> 32 == 0) + 1, cap
    )
    predecessors["key"], predecessors["head"], predecessors["tail"] = keys, cap, cap
    predecessors["position"] -= 1
    predecessors["used"] += 1
    if len(exhausted := np.flatnonzero(predecessors["used"] == _CONTEXT_LENGTH)):
        predecessors["before"][exhausted], predecessors["used"][exhausted] = (
            _symbols_before(text, predecessors["position"][exhausted]),
            0,
        )
    return source_indices, predecessors


def _sort_induced(
    block_keys: np.ndarray, induced: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort induced suffixes and return them with each successor's index in the merged block.

    Ties within the block are broken by prefix doubling, comparing successors 1, 2, 4, ... links along each chain.
    """
    sort_keys = induced["key"][induced["key"] < block_keys[-1]]
    block_size = len(block_keys)
    merged_size = len(block_keys) + len(sort_keys)
    slots = block_keys.searchsorted(np.sort(sort_keys)) + np.arange(len(sort_keys))
    ranks = np.append(np.delete(np.arange(merged_size), slots), slots)
    jumps = np.append(np.arange(block_size), successors[: len(sort_keys)])
    while len(sort_keys):
        order = sort_keys.argsort()
        tied = np.append(False, np.diff(sort_keys[order]) == 0)
        ranks[block_size + order] = np.maximum.accumulate(slots * ~tied)
        if not tied.any():
            break
        sort_keys = ranks[block_size:] * merged_size + ranks[jumps[block_size:]]
        jumps = jumps[jumps]
    index_by_successor = np.empty(merged_size, np.int64)
    index_by_successor[ranks[successors]] = np.arange(len(induced))
    successors = np.sort(induced["key"] >> 32 << 32 | ranks[successors]) & 0xFFFFFFFF
    return induced.take(index_by_successor[successors]), successors


def _compute_lcp(
    rows: np.ndarray, prev_row: np.void | None, step_minima: "_StepMinima"
) -> np.ndarray:
    """Compute each suffix's LCP with the previous one: within a bucket, one plus the minimum LCP between their successors."""

    def lag(field: str) -> np.ndarray:
        return np.concatenate(
            [
                rows[field][:1] if prev_row is None else [prev_row[field]],
                rows[field][:-1],
            ]
        )

    keys, prev_keys = rows["key"], lag("key")
    lcp = np.minimum(lag("tail"), rows["head"])
    key_diff = (keys ^ prev_keys) >> 31
    gap_indices = np.flatnonzero((key_diff == 0) & (keys - prev_keys > 1))
    gap_minima = step_minima.least(
        prev_keys[gap_indices] & (_SEED_FLAG - 1),
        (keys[gap_indices] & (_SEED_FLAG - 1)) - 1,
    )
    lcp[gap_indices] = np.minimum(lcp[gap_indices], gap_minima + 1)
    # Where induced suffixes meet seeds, one is L-type and the other S-type, so they share only the shorter leading run.
    lcp = np.where(
        key_diff == 0, lcp, np.minimum(lag("run"), rows["run"]) * (key_diff == 1)
    )
    if prev_row is None:
        lcp[0] = 0
    return lcp


def _resolve_pending_lcp(
    lcp: np.ndarray,
    slots: np.ndarray,
    prev_successors: np.ndarray,
    successors: np.ndarray,
) -> None:
    """Resolve in place the LCP values at ``slots``, whose successors are in the same block and may also be unresolved."""
    values = np.minimum(
        lcp[slots],
        _range_minima(_build_sparse_table(lcp), prev_successors, successors) + 1,
    )
    starts, ends = (
        slots.searchsorted(bounds, "right") - 1
        for bounds in (prev_successors, successors)
    )
    pending = np.flatnonzero((ends > starts) & (values > 1))
    starts, ends = starts[pending], ends[pending]
    while (
        decreased := (
            new_values := _range_minima(_build_sparse_table(values), starts, ends) + 1
        )
        < values[pending]
    ).any():
        values[pending[decreased]] = new_values[decreased]
    lcp[slots] = values


class _StepMinima:
    """Growable sparse table for range minimum queries over the minimum LCP of each completed sweep step."""

    def __init__(self, cap: int):
        self.step = 1
        self._table = np.full((1, 1), cap, np.int16)

    def append(self, min_lcp: int) -> None:
        if self.step == self._table.shape[1]:
            self._table = _build_sparse_table(np.tile(self._table[0], 4))
        levels = np.arange(len(self._table) - 1)
        prev_minima = self._table[levels, np.maximum(self.step - (1 << levels), 0)]
        self._table[:, self.step] = np.minimum.accumulate(
            np.append(min_lcp, prev_minima)
        )
        self.step += 1

    def least(
        self, start_exclusive: np.ndarray, end_inclusive: np.ndarray
    ) -> np.ndarray:
        return _range_minima(self._table, start_exclusive, end_inclusive)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table in which row ``j`` holds the minimum of the ``2**j`` values ending at each index."""
    table = np.zeros((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, half:], table[level - 1, :-half], out=table[level, half:]
        )
    return table


def _range_minima(
    table: np.ndarray, start_exclusive: np.ndarray, end_inclusive: np.ndarray
) -> np.ndarray:
    level = (
        (end_inclusive - start_exclusive).astype(np.float64).view(np.int64) >> 52
    ) - 1023
    row_offset = level * table.shape[1]
    return np.minimum(
        table.take(row_offset + end_inclusive),
        table.take(row_offset + start_exclusive + (1 << level)),
    )


def _sort_lms_suffixes(
    text: SpillableArray, cap: int, alphabet_size: int
) -> Iterator[np.ndarray]:
    """Yield the LMS suffixes in ascending order, each with its LCP with the next one."""
    context_fields = [
        (side, text.dtype, _CONTEXT_LENGTH) for side in ("before", "after")
    ]
    lms_records = SpillableArray(
        text.space,
        np.dtype(
            [("position", np.int32), ("run", np.int16), *context_fields], align=True
        ),
    )
    for positions, run_lengths in _find_lms_positions(text):
        rows = np.empty(len(positions), lms_records.dtype)
        rows["position"], rows["run"] = positions, np.minimum(run_lengths, cap)
        rows["before"], rows["after"] = _symbols_before(text, positions), _symbols_from(
            text, positions
        )
        lms_records.append(rows)
    reduced_suffix_array = SpillableArray(
        text.space,
        _SORTED_SUFFIX_DTYPE,
        sort_suffixes(
            _rank_lms_substrings(text, lms_records, alphabet_size),
            cap,
            len(lms_records),
        ),
    )

    def get_lookup_indices(block: np.ndarray) -> np.ndarray:
        """Return each LMS suffix's index, then those of the first LMS substrings where it and the next suffix differ."""
        current = block[: text.space.block_rows]
        next_positions = np.roll(block["position"], -1)[: len(current)]
        return np.concatenate(
            [
                current["position"],
                current["position"] + current["common"],
                next_positions + current["common"],
            ]
        )

    for gathered in lms_records.gather(
        map(get_lookup_indices, reduced_suffix_array.blocks(backwards=True, overlap=1))
    ):
        current, left, right = np.split(gathered, 3)
        rows = np.zeros(len(current), _suffix_dtype(text))
        rows["key"], rows["head"] = current["after"][:, 0].astype(np.int64) << 32, cap
        rows["tail"] = np.minimum(
            left["position"]
            - current["position"]
            + _compute_lms_lcp(text, left, right, cap),
            cap,
        )
        for field in ("position", "run", "before"):
            rows[field] = current[field]
        yield rows


def _find_lms_positions(
    text: SpillableArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of LMS positions and their run lengths."""
    starts = np.array([-1])
    symbols = np.array([-1])
    offset = 0
    for block in text.blocks():
        changes = np.flatnonzero(
            np.append(block[0] != symbols[-1], block[1:] != block[:-1])
        )
        starts = np.append(starts[-2:], offset + changes)
        symbols = np.append(symbols[-2:], block[changes])
        local_minima = (
            np.flatnonzero(
                (symbols[:-2] > symbols[1:-1]) & (symbols[1:-1] < symbols[2:])
            )
            + 1
        )
        offset += len(block)
        if len(local_minima):
            yield starts[local_minima], starts[local_minima + 1] - starts[local_minima]


def _compute_lms_lcp(
    text: SpillableArray, left: np.ndarray, right: np.ndarray, cap: int
) -> np.ndarray:
    """Compute the LCP of pairs of LMS suffixes, reading the text only for pairs whose cached symbols all match."""
    max_lengths = np.minimum(
        len(text) - np.maximum(left["position"], right["position"]), cap
    )
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    mismatches = left["after"] != right["after"]
    while True:
        num_matched = np.column_stack([mismatches, np.ones(len(active), bool)]).argmax(
            axis=1
        )
        lengths[active] += num_matched
        active = active[
            (num_matched == _CONTEXT_LENGTH) & (lengths[active] < max_lengths[active])
        ]
        if not len(active):
            return np.minimum(lengths, max_lengths)
        mismatches = np.not_equal(
            *(
                _symbols_from(text, side["position"][active] + lengths[active])
                for side in (left, right)
            )
        )


def _rank_lms_substrings(
    text: SpillableArray, lms_records: SpillableArray, alphabet_size: int
) -> SpillableArray:
    """Return the rank of each LMS substring, i.e. the number of LMS substrings that sort before it.

    Each pass refines the ranks (the ``name`` field) by as many symbols as fit in a key. The end of the text sorts below
    every symbol. The end of a substring sorts above every symbol, because that position is S-type while the same
    position in a longer substring is L-type.
    """
    pending = SpillQueue(text.space)
    finished = SpillQueue(text.space)
    for block in lms_records.blocks(overlap=1):
        starts = block["position"][: text.space.block_rows]
        ends = np.append(block["position"][1:], np.int32(len(text)))[: len(starts)]
        pending.push(make_keyed_records(starts, last=ends, name=np.zeros_like(starts)))

    symbol_bits, rank_bits, offset = (alphabet_size + 1).bit_length(), 0, 0
    while pending:
        symbols_per_key, by_content = (63 - rank_bits) // symbol_bits, SpillQueue(
            text.space
        )
        for rows in pending.drain():
            keys = rows["name"].astype(np.int64)
            for positions in (
                rows["key"] + (offset + i) for i in range(symbols_per_key)
            ):
                symbols = (text.take(positions).astype(np.int64) + 1) * (
                    positions < len(text)
                )
                keys = keys << symbol_bits | np.where(
                    positions > rows["last"], alphabet_size + 1, symbols
                )
            by_content.push(
                make_keyed_records(
                    keys, start=rows["key"].astype(np.int32), last=rows["last"]
                )
            )
        pending, rank_bits, offset = (
            SpillQueue(text.space),
            len(lms_records).bit_length(),
            offset + symbols_per_key,
        )
        for rows in _refine_ranks(by_content.drain(), symbols_per_key * symbol_bits):
            is_finished = rows["key"] + offset - 1 > rows["last"]
            finished.push(rows.compress(is_finished))
            pending.push(rows.compress(~is_finished))
    return SpillableArray(
        text.space, np.int32, (rows["name"] for rows in finished.drain())
    )


def _refine_ranks(
    sorted_blocks: Iterable[np.ndarray], new_bits: int
) -> Iterator[np.ndarray]:
    """Increase each previous rank (the key's high bits) by the number of rows with the same rank and a smaller key."""
    rows_seen = 0
    last_key = -1
    key_start = [0]
    rank_start = [0]
    for rows in sorted_blocks:
        keys = rows["key"]
        indices = rows_seen + np.arange(len(rows))
        key_diff = keys ^ np.append(last_key, keys[:-1])
        key_start = np.maximum.accumulate(
            np.where(key_diff != 0, indices, key_start[-1])
        )
        rank_start = np.maximum.accumulate(
            np.where(key_diff >> new_bits != 0, indices, rank_start[-1])
        )
        rows_seen = rows_seen + len(rows)
        last_key = keys[-1]
        ranks = (keys >> new_bits) + key_start - rank_start
        yield make_keyed_records(
            rows["start"], last=rows["last"], name=ranks.astype(np.int32)
        )
