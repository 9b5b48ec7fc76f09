"""Tables bucketed by their join keys, and word counts stored in that layout."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexiloom.operators.joins import join_lookup
from lexiloom.operators.lines import filter_books
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, release
from lexiloom.sources.tables import Manifest, Table

_ROWS_PER_BUCKET = 4_000_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
# Averaging this many slices per bucket keeps bucket sizes roughly balanced.
_SLICES_PER_BUCKET = 8


class BucketedTable(Table):
    """A table hashed on ``keys`` into ``buckets`` files. Tables with equal bucket counts join without a shuffle.

    Spark reads bucketing metadata only from its catalog. Here it is stored in the manifest, and a catalog entry exists
    only long enough to plan a read or write, so any session can use the table, with or without a metastore.
    """

    def __init__(self, location: Location, keys: Sequence[str], buckets: int = 1):
        super().__init__(location)
        self.keys = keys
        self.buckets = buckets

    def _write_files(self, rows: DataFrame, target_dir: Location) -> None:
        writer = (
            rows.repartition(self.buckets, *self.keys)
            .write.bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        with _temp_table_name(target_dir.spark) as name:
            writer.saveAsTable(name, "parquet", path=target_dir.absolute())

    def _read_versions(self, manifest: Manifest, versions: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        keys = ", ".join(self.keys)
        path = (
            (self.location / versions[0])
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({StructType.fromJson(manifest.schema).toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {manifest.buckets} BUCKETS LOCATION '{path}'"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    name = f"lexiloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedCounts:
    """Per-book word counts co-bucketed with book totals, so that frequencies need no shuffle or broadcast.

    Bucketing by book alone would put a very large book in a single task. To avoid that skew, each book's words are
    salted into a number of slices proportional to its size, and its total is replicated for each ``slice``.
    """

    _KEYS = ("book", "slice")

    def __init__(self, output: Location):
        self._counts = BucketedTable(output / "bucketed_counts", self._KEYS)
        self._totals = BucketedTable(output / "bucketed_totals", self._KEYS)
        self._rarities = Table(output / "word_rarities")

    def ensure(self, build_counts: Callable[[], DataFrame], fingerprint: str) -> None:
        """Build and write the counts, unless all three tables were already committed with this input fingerprint."""
        if all(
            table.made_from() == fingerprint
            for table in (self._counts, self._totals, self._rarities)
        ):
            return
        counts = materialize(build_counts())
        book_stats = materialize(
            counts.groupBy("book").agg(
                F.sum("n").alias("total"), F.count("*").alias("words")
            )
        )
        book_count, row_count = book_stats.agg(
            F.count("*"), F.coalesce(F.sum("words"), F.lit(1))
        ).first()
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        buckets = min(
            max(math.ceil(row_count / _ROWS_PER_BUCKET), parallelism), _MAX_BUCKETS
        )
        self._counts.buckets = self._totals.buckets = buckets

        book_slices = book_stats.withColumn(
            "slices", F.ceil(F.col("words") / row_count * buckets * _SLICES_PER_BUCKET)
        )
        counts_with_slices = join_lookup(
            counts, book_slices.filter("slices > 1").select("book", "slices"), ["book"]
        )
        salt = F.pmod(F.xxhash64("word"), F.coalesce("slices", F.lit(1)))
        self._counts.replace(
            counts_with_slices.select("book", salt.alias("slice"), "word", "n"),
            fingerprint,
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        self._totals.replace(
            book_slices.select("book", all_salts.alias("slice"), "total"), fingerprint
        )
        self._rarities.replace(
            counts.groupBy("word").agg(F.log(book_count / F.count("*")).alias("idf")),
            fingerprint,
        )
        release(counts, book_stats)

    def with_totals(self, books: Sequence[str] = ()) -> DataFrame:
        """Return ``book``, ``word``, ``n`` and ``total`` for the given books, or for all books by default."""
        joined = self._counts.read().join(
            self._totals.read().hint("merge"), list(self._KEYS)
        )
        return filter_books(joined, books).select("book", "word", "n", "total")

    def tf_idf(self, books: Sequence[str] = ()) -> DataFrame:
        """Return the word counts with ``tf``, ``idf`` and ``tf_idf``. IDF is computed over the whole corpus."""
        counts_with_idf = join_lookup(
            self.with_totals(books), self._rarities.read(), ["word"]
        )
        tf = F.col("n") / F.col("total")
        return counts_with_idf.select(
            "book",
            "word",
            "n",
            tf.alias("tf"),
            "idf",
            (tf * F.col("idf")).alias("tf_idf"),
        )
