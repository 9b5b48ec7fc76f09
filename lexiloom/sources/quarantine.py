"""Split parser output into valid and rejected rows. Parsers flag invalid rows with a non-null ``reason``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows, without the ``reason`` column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the invalid rows with the ``columns`` needed to repair them and the rejection ``reason``."""
    return df.filter(F.col("reason").isNotNull()).select(*columns, "reason")
