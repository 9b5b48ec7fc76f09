"""Filesystem operations that PySpark lacks, for any storage Spark can read (HDFS, S3, local)."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, for readers that resolve relative paths against a different base."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._store.getContentSummary(self._path).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when any file under this path is added, removed or rewritten."""
        files = self.spark.read.load(self.uri, "binaryFile", recursiveFileLookup=True)
        count, digest = files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{self.uri}:{count}:{digest}"

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        with self._parquet_reader(self._path) as reader:
            return len(reader.getRowGroups())

    def sample_columns(self) -> list[str] | None:
        """Return the column names of one Parquet file, including partition columns, or None if no file is found."""
        status = self._store.getFileStatus(self._path)
        partition_cols = []
        while status and status.isDirectory():
            partition_cols += status.getPath().getName().split("=")[:-1]
            entries = self._store.listStatus(status.getPath())
            status = next(
                (
                    entry
                    for entry in entries
                    if entry.getPath().getName()[0] not in "._"
                ),
                None,
            )
        if not status:
            return None
        with self._parquet_reader(status.getPath()) as reader:
            return partition_cols + [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields().toArray()
            ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        with closing(self._store.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if not self._store.rename(temp_path, self._path):
            raise OSError(f"could not publish {self.uri}")

    def rewrite_text(self, text: str) -> None:
        """Overwrite this file. Not atomic: concurrent readers may see partial content."""
        with closing(self._store.create(self._path, True)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories that this run named and created."""
        self._store.delete(self._path, True)

    def _parquet_reader(self, path) -> closing:
        jvm = self.spark._jvm
        package = "org.apache.parquet.hadoop"
        input_file = getattr(jvm, f"{package}.util.HadoopInputFile").fromPath(
            path, self._store.getConf()
        )
        return closing(getattr(jvm, f"{package}.ParquetFileReader").open(input_file))

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _store(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
