"""Versioned tables with atomic commits, which remain readable during writes and after failed writes.

Each write creates a new version directory (``v00000001``, ``v00000002``, ...) of ordinary Spark files and is committed
by publishing a small manifest in it. The latest directory with a manifest defines the table state. A version hint file
points to it, so lookup cost is independent of the number of versions. Data is never overwritten or deleted;
``superseded`` lists the versions that can be expired. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexiloom.operators.joins import join_lookup
from lexiloom.operators.ranking import get_latest_records
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.formats import read_files, write_files

_MANIFEST_FILE = "_manifest.json"
_VERSION_HINT_FILE = "_latest"
_TARGET_FILE_BYTES = 128 << 20
_VERSION_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Manifest:
    """Metadata for reading a table: the latest snapshot and subsequent changes, merged by ``keys`` or appended."""

    schema: dict
    file_format: str
    snapshot: str
    made_from: str | None = None
    changes: Sequence[str] = ()
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    partitioned: bool = False
    buckets: int = 0
    last_batch: int = -1
    # Compaction level (number of times merged) of the snapshot and of each appended change.
    merges: Sequence[int] = ()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the table at ``path``."""
    return Table(Location(spark, str(path))).read()


class Table:
    """A versioned table where each write replaces the entire contents."""

    buckets = 0

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.location = location
        self.partition_by = partition_by
        self.file_format = file_format

    def exists(self) -> bool:
        return self._manifest() is not None

    def made_from(self) -> str | None:
        """Return the input lineage recorded by the latest commit, if any."""
        manifest = self._manifest()
        return manifest and manifest.made_from

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read the current rows. ``predicate`` is pushed down to every scan, so in keyed tables it may only use keys."""
        manifest = self._required_manifest()
        if not manifest.keys:
            return self._read_versions(
                manifest, [manifest.snapshot, *manifest.changes]
            ).filter(predicate)
        snapshot = self._read_versions(manifest, [manifest.snapshot]).filter(predicate)
        changes = self._read_versions(manifest, manifest.changes).filter(predicate)
        changed_keys = changes.select(*manifest.keys)
        unchanged_rows = join_lookup(snapshot, changed_keys, manifest.keys, "left_anti")
        rows_to_merge = join_lookup(
            snapshot, changed_keys, manifest.keys, "left_semi"
        ).unionByName(changes)
        return unchanged_rows.unionByName(
            get_latest_records(rows_to_merge, manifest.keys, manifest.newest_by)
        )

    def replace(self, rows: DataFrame, made_from: str | None = None) -> DataFrame:
        """Replace the table contents with ``rows``, which may derive from this table, and return the stored rows."""
        version = self._write_version(rows)
        manifest = self._describe(rows, version, made_from)
        self._publish(version, manifest)
        return self._read_versions(manifest, [version])

    def ensure(self, build: Callable[[], DataFrame], made_from: str) -> DataFrame:
        """Reuse the table if it was committed from the same inputs; otherwise replace it with ``build()``."""
        return (
            self.read()
            if self.made_from() == made_from
            else self.replace(build(), made_from)
        )

    def current_folder(self) -> str:
        """Return the URI of the latest snapshot directory, for readers that do not use this library."""
        return (self.location / self._required_manifest().snapshot).uri

    def last_write(self) -> Location:
        """Return the directory of the latest committed write, whether full or incremental."""
        manifest = self._required_manifest()
        return self.location / [manifest.snapshot, *manifest.changes][-1]

    def superseded(self) -> list[str]:
        """List the directories of obsolete and aborted writes, which can be deleted once in-flight reads finish."""
        manifest = self._required_manifest()
        active = [manifest.snapshot, *manifest.changes]
        return [
            (self.location / name).uri
            for name in self._versions()
            if name < active[-1] and name not in active
        ]

    def _versions(self) -> list[str]:
        return [
            name for name in self.location.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _recent_versions(self) -> list[str]:
        """List versions from the hinted one onward, or all versions if the hint is missing, corrupt or stale."""
        hint_file = self.location / _VERSION_HINT_FILE
        try:
            version = hint_file.read_text() if hint_file.exists() else ""
        except Py4JJavaError:
            version = ""
        recent_versions = []
        while (
            _VERSION_PATTERN.fullmatch(version) and (self.location / version).exists()
        ):
            recent_versions.append(version)
            version = _next_version(version)
        return recent_versions or self._versions()

    def _manifest(self) -> Manifest | None:
        for version in reversed(self._recent_versions()):
            manifest_file = self.location / version / _MANIFEST_FILE
            if manifest_file.exists():
                return Manifest(**json.loads(manifest_file.read_text()))
        return None

    def _required_manifest(self) -> Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.location.uri}")
        return manifest

    def _write_version(self, rows: DataFrame) -> str:
        version = _next_version(max(self._recent_versions(), default="v0"))
        self._write_files(rows, self.location / version)
        return version

    def _write_files(self, rows: DataFrame, directory: Location) -> None:
        write_files(rows, directory.uri, self.file_format, self.partition_by)

    def _describe(
        self, rows: DataFrame, version: str, made_from: str | None
    ) -> Manifest:
        layout = {"partitioned": bool(self.partition_by), "buckets": self.buckets}
        return Manifest(
            rows.schema.jsonValue(), self.file_format, version, made_from, **layout
        )

    def _publish(self, version: str, manifest: Manifest) -> None:
        (self.location / version / _MANIFEST_FILE).publish_text(
            json.dumps(asdict(manifest))
        )
        (self.location / _VERSION_HINT_FILE).rewrite_text(version)

    def _read_versions(self, manifest: Manifest, versions: Sequence[str]) -> DataFrame:
        uris = [(self.location / version).uri for version in versions]
        # Spark's partition discovery supports only one root directory per read.
        uri_groups = [[uri] for uri in uris] if manifest.partitioned else [uris]
        schema = StructType.fromJson(manifest.schema)
        dfs = [
            read_files(self.location.spark, group, manifest.file_format, schema)
            for group in uri_groups
        ]
        return reduce(DataFrame.union, dfs)


class AppendOnlyTable(Table):
    """A table that appends numbered streaming micro-batches idempotently, so replaying a batch is a no-op.

    Uses tiered compaction: once ``merge_every`` versions have the same compaction level, they are merged into one, so
    the number of active versions grows logarithmically.
    """

    def __init__(self, location: Location, merge_every: int = 32):
        super().__init__(location)
        self.merge_every = merge_every

    def append(
        self, rows: DataFrame, batch_id: int, made_from: str | None = None
    ) -> None:
        manifest = self._manifest()
        if manifest and batch_id <= manifest.last_batch:
            return
        versions, levels = (
            ([manifest.snapshot, *manifest.changes], [*manifest.merges])
            if manifest
            else ([], [])
        )
        versions.append(self._write_version(rows))
        levels.append(0)
        while True:
            manifest = self._describe(rows, versions[0], made_from)
            self._publish(
                versions[-1],
                replace(
                    manifest, changes=versions[1:], last_batch=batch_id, merges=levels
                ),
            )
            num_at_level = levels.count(levels[-1])
            if num_at_level < self.merge_every:
                return
            num_files = (
                1
                + sum(
                    (self.location / version).size()
                    for version in versions[-num_at_level:]
                )
                // _TARGET_FILE_BYTES
            )
            versions[-num_at_level:] = [
                self._write_version(
                    self._read_versions(manifest, versions[-num_at_level:]).coalesce(
                        num_files
                    )
                )
            ]
            levels[-num_at_level:] = [levels[-1] + 1]


class KeyedTable(Table):
    """A merge-on-read table that keeps the latest row per key, ordered by ``newest_by``.

    An upsert writes only the incoming rows, so its cost is independent of the table size. Upserts are idempotent:
    replaying the same rows, or older ones, leaves the contents unchanged.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        newest_by: Sequence[str],
        max_changes: int = 16,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(location, partition_by)
        self.keys = keys
        self.newest_by = newest_by
        self.max_changes = max_changes

    def upsert(self, rows: DataFrame, made_from: str | None = None) -> None:
        manifest = self._manifest()
        if manifest is None:
            self.replace(get_latest_records(rows, self.keys, self.newest_by), made_from)
            return
        self._write_changes(
            rows,
            replace(manifest, made_from=made_from or manifest.made_from),
            keep=manifest.changes,
        )
        if len(manifest.changes) >= self.max_changes:
            self._compact()

    def _compact(self) -> None:
        """Compact the changes into one version, or into a new snapshot once they reach 25% of the snapshot size."""
        manifest = self._required_manifest()
        changed_bytes = sum(
            (self.location / version).size() for version in manifest.changes
        )
        if 4 * changed_bytes >= (self.location / manifest.snapshot).size():
            self.replace(self.read(), manifest.made_from)
        else:
            self._write_changes(
                self._read_versions(manifest, manifest.changes), manifest, keep=[]
            )

    def _write_changes(
        self, rows: DataFrame, manifest: Manifest, keep: Sequence[str]
    ) -> None:
        version = self._write_version(
            get_latest_records(rows, self.keys, self.newest_by)
        )
        self._publish(
            version,
            replace(
                manifest,
                changes=[*keep, version],
                keys=self.keys,
                newest_by=self.newest_by,
            ),
        )


def _next_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:08d}"
