"""Dense and sparse matrices from long tables of counts."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexiloom.functions.numeric import total
from lexiloom.operators.joins import join_lookup, alias_columns, with_group_aggregates
from lexiloom.operators.ranking import with_row_number


def to_dense_matrix(
    counts: DataFrame, row: str, column: str, values: Sequence[str]
) -> DataFrame:
    """One row per ``row`` and one column for each of the ``values`` of ``column``; absent cells are 0."""
    cells = [
        total(F.when(F.col(column) == value, F.col("n"))).alias(value)
        for value in values
    ]
    return counts.filter(F.col(column).isin(*values)).groupBy(row).agg(*cells)


def index_vocabulary(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Each group's distinct words with their ``index``, from 0 in code point order, and their number ``size``."""
    numbered = with_row_number(
        counts.select(*per, "word").distinct(), "number", ["word"], per
    )
    sized = with_group_aggregates(
        numbered, numbered, per, size=F.max("number").cast("int")
    )
    return sized.select(
        *per, "word", (F.col("number") - 1).cast("int").alias("index"), "size"
    )


def to_sparse_rows(
    counts: DataFrame, vocabulary: DataFrame, document: str, per: Sequence[str] = ()
) -> DataFrame:
    """Each document as a sparse vector: ``size``, ascending ``indices`` and their ``counts``.

    A vector is one row, so this is for documents that arrived as one row, such as posts.
    """
    indexed = join_lookup(counts, vocabulary, [*per, "word"])
    vectors = indexed.groupBy(*per, document, "size").agg(
        F.sort_array(F.collect_list(F.struct("index", "n"))).alias("cells")
    )
    return vectors.select(
        *per,
        document,
        "size",
        F.col("cells.index").alias("indices"),
        F.col("cells.n").alias("counts")
    )


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Every ``word`` with its ``occurrences`` and ``index``, from 0 for the most frequent; ties go by code point."""
    totals = counts.groupBy("word").agg(F.sum("n").alias("occurrences"))
    numbered = with_row_number(totals, "number", [F.desc("occurrences"), "word"])
    return numbered.select(
        "word", (F.col("number") - 1).cast("int").alias("index"), "occurrences"
    )


def build_feature_vectors(
    counts: DataFrame, vocabulary: DataFrame, size: int, keys: Sequence[str]
) -> DataFrame:
    """Each document, known by ``keys``, with its counts as ``features``, a sparse vector that MLlib takes as it is.

    Words get their index by a join, so unlike with ``CountVectorizer``, the vocabulary never meets in one process.
    """
    cells = F.sort_array(
        F.collect_list(F.struct("index", F.col("n").cast("double").alias("value")))
    )
    listed = (
        join_lookup(counts, vocabulary, ["word"], "inner")
        .groupBy(*keys)
        .agg(cells.alias("cells"))
    )
    return listed.select(
        *keys, to_sparse_vector(F.col("cells"), size).alias("features")
    )


def to_sparse_vector(cells: Column, size: int) -> Column:
    """MLlib's sparse vector of cells that have an ascending ``index`` and a ``value``.

    No cast leads to that type. The JSON reader does, and unlike a UDF it stays in the JVM.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": cells["index"],
        "values": cells["value"],
    }
    written = F.to_json(F.struct(F.struct(*alias_columns(fields)).alias("vector")))
    return F.from_json(written, StructType().add("vector", VectorUDT()))["vector"]


def vector_to_cells(vector: Column | str) -> Column:
    """The cells of a sparse vector; the reverse of ``as_vector``."""
    parts = F.unwrap_udt(vector)
    return F.arrays_zip(parts["indices"].alias("index"), parts["values"].alias("value"))
