"""Text analytics on PySpark for large collections of social posts and books."""

from lexiloom.runtime.session import build_session
from lexiloom.sources.tables import read_table

__all__ = ["build_session", "read_table"]
