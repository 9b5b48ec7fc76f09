"""Per-book word counts that are updated incrementally as new books and editions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.operators.joins import join_lookup
from lexiloom.operators.tokens import count_by, tokenize
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize
from lexiloom.sources.books import EDITION_ORDER, validate_files, get_latest_editions
from lexiloom.sources.tables import KeyedTable, Table


class StoredWordCounts:
    """Maintains ``word_counts`` (book, word, n) and ``editions``, which tracks the last processed file per book."""

    def __init__(self, output: Location):
        self._counts = Table(output / "word_counts")
        self._editions = KeyedTable(output / "editions", ["book"], EDITION_ORDER)

    def exists(self) -> bool:
        return self._counts.exists()

    def read(self) -> DataFrame:
        return self._counts.read()

    def seed(self, counts: DataFrame) -> None:
        self._counts.replace(counts)

    def apply_files(self, files: DataFrame) -> None:
        """Add counts for new books and replace the counts of books that have a newer edition in ``files``.

        Only those files are tokenized. They are marked as processed last, so a retry after a partial failure
        reapplies them idempotently.
        """
        new_editions = materialize(
            self._unapplied(get_latest_editions(validate_files(files)))
        )
        if new_editions.isEmpty():
            return
        unchanged_counts = join_lookup(
            self.read(), new_editions.select("book"), ["book"], "left_anti"
        )
        self._counts.replace(
            unchanged_counts.unionByName(
                count_by(tokenize(new_editions, "content"), "book", "word")
            )
        )
        self._editions.upsert(new_editions.select("book", *EDITION_ORDER))

    def _unapplied(self, editions: DataFrame) -> DataFrame:
        if not self._editions.exists():
            return editions
        version = F.struct(*EDITION_ORDER)
        applied_versions = self._editions.read().select(
            "book", version.alias("applied")
        )
        is_newer = F.col("applied").isNull() | (version > F.col("applied"))
        return (
            editions.join(applied_versions, "book", "left")
            .filter(is_newer)
            .drop("applied")
        )
