"""Arrays and priority queues that spill to disk to keep a task within its memory budget."""

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow.fs

_PAGE_ROWS = 256
_RUNS_PER_MERGE = 32


class SpillSpace:
    """A memory budget shared by spillable arrays, with a spill directory under ``parent_uri``.

    The directory is private to this instance: it is created on first use and deleted on exit. In addition to the
    budget, each step of an algorithm holds a few blocks of ``block_rows`` rows in memory.
    """

    def __init__(self, parent_uri: str, memory_bytes: int, block_rows: int = 1 << 16):
        self.free_bytes = memory_bytes
        self.block_rows = block_rows
        self.spilled_bytes = 0
        self._parent_uri, self._folder = parent_uri, None
        self.store: pyarrow.fs.FileSystem | None = None

    def __enter__(self) -> "SpillSpace":
        return self

    def __exit__(self, *_) -> None:
        if self.store:
            store, self.store = self.store, None
            store.delete_dir(self._folder)

    def new_path(self) -> str:
        if not self.store:
            # Arrow expects the s3:// scheme instead of Hadoop's s3a://.
            self.store, parent_path = pyarrow.fs.FileSystem.from_uri(
                self._parent_uri.replace("s3a://", "s3://")
            )
            self._folder = f"{parent_path}/spill-{uuid.uuid4().hex}"
            self.store.create_dir(self._folder)
        return f"{self._folder}/{uuid.uuid4().hex}"


class SpillableArray:
    """An append-only array that spills to a file if it exceeds the memory budget. Appends must precede reads."""

    def __init__(
        self, space: SpillSpace, dtype: np.dtype, blocks: Iterable[np.ndarray] = ()
    ):
        self.space, self.dtype = space, np.dtype(dtype)
        self._parts: list[np.ndarray] = []
        self._length = self._reserved = 0
        self._path = self._file = None
        for block in blocks:
            self.append(block)

    def __len__(self) -> int:
        return self._length

    def __del__(self) -> None:
        self.space.free_bytes += self._reserved
        if self._file and self.space.store:
            self._file.close()
            self.space.store.delete_file(self._path)

    def append(self, rows: np.ndarray) -> None:
        rows = np.ascontiguousarray(rows, self.dtype)
        self._parts.append(rows)
        self._length += len(rows)
        if not self._file and rows.nbytes <= self.space.free_bytes:
            self.space.free_bytes -= rows.nbytes
            self._reserved += rows.nbytes
            return
        if not self._file:
            self._path = self.space.new_path()
            self._file = self.space.store.open_output_stream(self._path)
        self.space.spilled_bytes += sum(
            self._file.write(part.view(np.uint8)) for part in self._parts
        )
        self.space.free_bytes += self._reserved
        self._parts, self._reserved = [], 0

    def read(self, start: int, stop: int) -> np.ndarray:
        if not self._file:
            if len(self._parts) != 1:
                self._parts = [stacked([np.empty(0, self.dtype), *self._parts])]
            return self._parts[0][start:stop]
        if self._file.writable():
            self._file.close()
            self._file = self.space.store.open_input_file(self._path)
        row_bytes = self.dtype.itemsize
        return np.frombuffer(
            self._file.read_at(
                (min(stop, len(self)) - start) * row_bytes, start * row_bytes
            ),
            self.dtype,
        )

    def blocks(self, backwards: bool = False, overlap: int = 0) -> Iterator[np.ndarray]:
        """Iterate over all rows in blocks. Each block also includes the first ``overlap`` rows of the next one."""
        size = self.space.block_rows
        if backwards:
            return (
                self.read(max(stop - size - overlap, 0), stop)[::-1]
                for stop in range(len(self), 0, -size)
            )
        return (
            self.read(start, start + size + overlap)
            for start in range(0, len(self), size)
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the rows at ``indexes``, clipped to the array bounds. Reads of adjacent spilled pages are coalesced."""
        if not self._file:
            return self.read(0, len(self)).take(indexes, mode="clip")
        pages, page_offsets = np.divmod(indexes.clip(0, len(self) - 1), _PAGE_ROWS)
        unique_pages, page_slots = np.unique(pages, return_inverse=True)
        page_runs = np.split(
            unique_pages, np.flatnonzero(np.diff(unique_pages) > 1) + 1
        )
        loaded = stacked(
            [
                self.read(int(run[0]) * _PAGE_ROWS, int(run[-1] + 1) * _PAGE_ROWS)
                for run in page_runs
            ]
        )
        return loaded.take(
            page_slots.reshape(indexes.shape) * _PAGE_ROWS + page_offsets
        )

    def gather(self, index_blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the result of ``take`` for each block of scattered indexes.

        A spill file is scanned only once: lookups are sorted by index, and results are sorted back into request order.
        """
        if not self._file:
            yield from map(self.take, index_blocks)
            return
        requests = SpillQueue(self.space)
        results = SpillQueue(self.space)
        bounds = [0]
        for indexes in index_blocks:
            requests.push(
                make_keyed_records(indexes, turn=bounds[-1] + np.arange(len(indexes)))
            )
            bounds.append(bounds[-1] + len(indexes))
        for request_block in requests.drain():
            results.push(
                make_keyed_records(
                    request_block["turn"], row=self.take(request_block["key"])
                )
            )
        ordered_rows = SpillableArray(
            self.space, self.dtype, (block["row"] for block in results.drain())
        )
        yield from map(ordered_rows.read, bounds, bounds[1:])


class SpillQueue:
    """A min-priority queue of records ordered by ``key``, stored as sorted runs in spillable arrays.

    Records with equal keys keep their relative order within a single push.
    """

    def __init__(self, space: SpillSpace):
        self._space, self._pending_rows = space, 0
        self._pending: list[np.ndarray] = []
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._pending or self._runs)

    def push(self, rows: np.ndarray) -> None:
        if len(rows):
            self._pending.append(rows)
            self._pending_rows += len(rows)
        if self._pending_rows > 8 * self._space.block_rows:
            self._close_run()

    def push_tape(self, sorted_rows: SpillableArray) -> None:
        if len(sorted_rows):
            self._runs.append(_SortedRun(sorted_rows))

    def drain(self) -> Iterator[np.ndarray]:
        """Pop sorted blocks until the queue is empty. Records may be pushed during iteration."""
        while self:
            self._close_run()
            yield _pop_smallest(self._runs, self._space.block_rows)

    def _close_run(self) -> None:
        if not self._pending:
            return
        rows, self._pending, self._pending_rows = merged(self._pending), [], 0
        self.push_tape(SpillableArray(self._space, rows.dtype, [rows]))
        if len(self._runs) >= 2 * _RUNS_PER_MERGE:
            self._runs.sort(key=len)
            shortest_runs, self._runs = (
                self._runs[:_RUNS_PER_MERGE],
                self._runs[_RUNS_PER_MERGE:],
            )
            merged_run = SpillableArray(self._space, rows.dtype)
            while shortest_runs:
                merged_run.append(_pop_smallest(shortest_runs, self._space.block_rows))
            self.push_tape(merged_run)


class _SortedRun:
    """A read cursor over a sorted array, with an index of the last key in each page."""

    def __init__(self, sorted_rows: SpillableArray):
        self._tape, self._next = sorted_rows, 0
        page_ends = np.arange(0, len(sorted_rows), _PAGE_ROWS) + _PAGE_ROWS - 1
        chunks = np.array_split(page_ends, len(page_ends) // _PAGE_ROWS + 1)
        self._marks = np.concatenate(
            [sorted_rows.take(chunk)["key"] for chunk in chunks]
        )

    def __len__(self) -> int:
        return len(self._tape) - self._next

    def marks(self, num_pages: int) -> np.ndarray:
        return self._marks[self._next // _PAGE_ROWS :][:num_pages]

    def pop_through(self, key: int) -> np.ndarray:
        rows = self._tape.read(
            self._next, (int(self._marks.searchsorted(key, "right")) + 1) * _PAGE_ROWS
        )
        rows = rows[: rows["key"].searchsorted(key, "right")]
        self._next += len(rows)
        return rows


def make_keyed_records(key: np.ndarray, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array for ``SpillQueue`` from a sort key and payload columns."""
    fields = [
        ("key", np.int64),
        *((name, values.dtype) for name, values in columns.items()),
    ]
    rows = np.empty(len(key), np.dtype(fields, align=True))
    for name, values in {"key": key, **columns}.items():
        rows[name] = values
    return rows


def merged(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays and stable-sort the result by key."""
    rows = stacked(parts)
    return rows.take(rows["key"].argsort(kind="stable"))


def stacked(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate as raw bytes, because NumPy would copy records field by field."""
    return (
        np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)
        if parts[1:]
        else parts[0]
    )


def _pop_smallest(runs: list[_SortedRun], target_rows: int) -> np.ndarray:
    """Pop roughly ``target_rows`` of the smallest records, and remove exhausted runs from ``runs`` in place."""
    num_pages = max(target_rows // _PAGE_ROWS, 1)
    cutoff_key = np.sort(np.concatenate([run.marks(num_pages) for run in runs]))[
        :num_pages
    ][-1]
    rows = merged([run.pop_through(cutoff_key) for run in runs])
    runs[:] = filter(len, runs)
    return rows
