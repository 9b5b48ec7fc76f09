"""Filesystem access from Python tasks on executors, where Spark's readers are unavailable."""

import re
import sys

import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HADOOP_PATH = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem for ``path`` and the path within it. As in Hadoop, paths are not percent-encoded."""
    scheme, authority, fs_path = _HADOOP_PATH.fullmatch(path).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), fs_path
    filesystem, root = pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + fs_path
