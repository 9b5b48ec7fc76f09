"""Tokenize text into one row per word or n-gram, preserving the other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.arrays import sliding_ngrams, word_columns
from lexiloom.functions.text import words


def tokenize(
    rows: DataFrame, text_col: str = "text", keep_wordless: bool = False
) -> DataFrame:
    """Explode the text column into one row per ``word``, with its 1-based position ``pos``.

    A text with no words produces no rows, or one row with a null word if ``keep_wordless`` is set.
    """
    explode = F.posexplode_outer if keep_wordless else F.posexplode
    tokens = rows.select("*", explode(words(text_col)).alias("pos", "word")).drop(
        text_col
    )
    return tokens.withColumn("pos", F.col("pos") + 1)


def count_words(
    rows: DataFrame, text_col: str = "text", keep_wordless: bool = False
) -> DataFrame:
    """Explode the text column into one row per distinct ``word``, with its count ``n``.

    Equivalent to counting the output of ``tokenize`` by text and word, but each task holds only one text's words
    in memory at a time.
    """
    return count_items(
        rows.withColumn("_words", words(text_col)).drop(text_col),
        "_words",
        keep_wordless,
    )


def count_items(rows: DataFrame, array_col: str, keep_empty: bool = False) -> DataFrame:
    """Explode an array of words into one row per distinct ``word``, with its count ``n``."""
    other_cols = [name for name in rows.columns if name != array_col]
    sorted_words = F.col("_ordered")
    run_ends = F.transform(
        sorted_words,
        lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1),
    )
    # Wrapping the arrays in generators stops Catalyst from recomputing them for every word.
    with_arrays = rows.select(
        *other_cols, F.explode(F.array(F.sort_array(array_col))).alias("_ordered")
    )
    with_arrays = with_arrays.withColumn(
        "_ends", F.explode(F.array(F.array_compact(run_ends)))
    )
    runs = with_arrays.select(
        "*",
        (F.posexplode_outer if keep_empty else F.posexplode)("_ends").alias(
            "place", "_end"
        ),
    )
    run_length = F.coalesce(
        F.col("_end") - F.zeroifnull(F.get("_ends", F.col("place") - 1)), F.lit(1)
    ).cast("bigint")
    return runs.select(
        *other_cols,
        F.get(sorted_words, F.col("_end") - 1).alias("word"),
        run_length.alias("n")
    )


def ngrams(
    rows: DataFrame, n: int, text_col: str = "text", padded: bool = False
) -> DataFrame:
    """Explode the text column into one row per n-gram, with ``pos`` and ``word1`` to ``word<n>``.

    With ``padded``, incomplete n-grams at the end of the text are included and padded with nulls.
    """
    other_cols = [name for name in rows.columns if name != text_col]
    tokenized = rows.select(*other_cols, words(text_col).alias("_words"))
    exploded = tokenized.select(
        *other_cols,
        F.posexplode(sliding_ngrams("_words", n, padded)).alias("pos", "_run")
    )
    return exploded.select(*other_cols, (F.col("pos") + 1).alias("pos"), "_run.*")


def phrases(rows: DataFrame, sizes: Sequence[int], text_col: str = "text") -> DataFrame:
    """Extract n-grams of several sizes in one pass, returning ``n``, ``pos`` and the space-joined ``ngram``."""

    def build_ngram(n: int) -> Column:
        cols = word_columns(n)
        return F.when(
            F.isnotnull(cols[-1]),
            F.struct(F.lit(n).alias("n"), F.concat_ws(" ", *cols).alias("ngram")),
        )

    other_cols = [name for name in rows.columns if name != text_col]
    exploded = ngrams(rows, max(sizes), text_col, padded=True).select(
        *other_cols, "pos", F.inline(F.array(*map(build_ngram, sizes)))
    )
    return exploded.filter(F.col("n").isNotNull()).select(
        *other_cols, "n", "pos", "ngram"
    )


def drop_stop_words(
    rows: DataFrame,
    stop_words: DataFrame,
    columns: Sequence[str] = ("word",),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Drop rows where any of ``columns`` matches a word in ``stop_words`` or ``extra``.

    Stop words are matched exactly, without normalization. Spark decides whether to broadcast the list based on
    its file size.
    """
    stop_list = stop_words.select(F.col("word").alias("_stop_word"))
    for name in columns:
        if extra:
            rows = rows.filter(F.col(name).isNull() | ~F.col(name).isin(*extra))
        rows = rows.join(stop_list, F.col(name) == F.col("_stop_word"), "left_anti")
    return rows


def count_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the row count ``n``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def with_word_counts(entries: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``n``, the number of occurrences of each entry's ``word`` in ``tokens``, or 0 if there are none."""
    counts = count_by(tokens.join(entries, "word", "left_semi"), "word")
    return entries.join(counts, "word", "left").fillna(0, ["n"])
