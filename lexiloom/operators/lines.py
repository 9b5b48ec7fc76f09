"""Order-dependent operations on tables of ``book``, ``line_pos`` and ``text``: line numbers, chapters and n-grams.

One book may be a large part of the corpus, so partitioning lines by book alone would cause skew. Positions
are unique within a book, so a bucket of lines that share all but the lowest b bits of ``line_pos`` has at
most 2**b rows. Each bucket is processed separately, and only a small summary of it is passed to the parent
bucket on the next level. A few levels cover all 64 bits, regardless of gaps between positions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.arrays import head, sliding_ngrams, tail, word_columns
from lexiloom.functions.text import HEADING_PATTERN, has_word, is_heading, words
from lexiloom.runtime.scratch import materialize

SECTION_LINES = 80

# Number of position bits covered by each bucketing level; a final level covers the remaining bits.
_NUMBERING_BITS = (16, 24)
_PASSAGE_BITS = 12
_BOUNDARY_BITS = (17, 17)


def filter_books(rows: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Filter to the given books, or keep all rows if ``titles`` is empty. The filter is pushed down to the scan."""
    return rows.filter(F.col("book").isin(*titles)) if titles else rows


def number_lines(lines: DataFrame, heading_pattern: str = HEADING_PATTERN) -> DataFrame:
    """Add ``linenumber``, 1-based per book, and ``chapter``, the count of headings up to and including the line."""
    increments = {
        "linenumber": F.lit(1),
        "chapter": is_heading("text", heading_pattern).cast("int"),
    }
    return with_running_totals(lines, "book", "line_pos", increments)


def get_section_index(linenumber: str, section_lines: int = SECTION_LINES) -> Column:
    """Return a line's section index. Line numbers are 1-based, so section 0 is one line short."""
    if section_lines < 1:
        raise ValueError(f"a section needs at least one line, got {section_lines}")
    return F.call_function("div", F.col(linenumber), F.lit(section_lines))


def with_running_totals(
    rows: DataFrame, group: str, position: str, increments: Mapping[str, Column]
) -> DataFrame:
    """Add the running sum of each of ``increments``, ordered by ``position``, an integer unique within the group."""
    valid_rows = rows.filter(F.col(group).isNotNull() & F.col(position).isNotNull())
    return _compute_prefix_sums(
        valid_rows, group, position, increments, _NUMBERING_BITS
    )


def _compute_prefix_sums(
    rows: DataFrame,
    group: str,
    position: str,
    increments: Mapping[str, Column],
    level_bits: Sequence[int],
) -> DataFrame:
    keys = [group, "_stretch"] if level_bits else [group]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        name: F.sum(increment).over(running_window)
        for name, increment in increments.items()
    }
    if not level_bits:
        return rows.withColumns(local_sums)

    rows = rows.withColumn("_stretch", _stretch(position, level_bits[0]))
    bucket_sums = rows.groupBy(group, F.col("_stretch").alias("_slot")).agg(
        *[
            F.sum(increment).alias(f"_sum_{name}")
            for name, increment in increments.items()
        ]
    )
    sum_cols = {name: F.col(f"_sum_{name}") for name in increments}
    offsets = _compute_prefix_sums(
        bucket_sums, group, "_slot", sum_cols, level_bits[1:]
    ).select(
        group,
        F.col("_slot").alias("_stretch"),
        F.struct(
            *[(F.col(name) - sum_cols[name]).alias(name) for name in increments]
        ).alias("_before"),
    )
    # The join and the window share one shuffle. A left join ensures that ``rows`` is never broadcast.
    joined = rows.withColumns(local_sums).join(offsets, keys, "left")
    totals = {
        name: F.col(name) + F.zeroifnull(F.col("_before")[name]) for name in increments
    }
    return joined.withColumns(totals).drop("_stretch", "_before")


def _stretch(position: str, bits: int) -> Column:
    """Return a position's bucket ID. It is non-nullable, so joins add no null filters that prevent scan reuse."""
    return F.coalesce(F.shiftright(F.col(position).cast("bigint"), bits), F.lit(0))


def ngrams_across_lines(lines: DataFrame, n: int) -> DataFrame:
    """Return each book's n-grams, including those that span line breaks, as ``book``, ``word1``..."""
    return _build_word_chunks(lines, n - 1).select(
        "book", F.inline(sliding_ngrams("words", n))
    )


def hashed_ngrams_across_lines(lines: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute n-grams of several sizes in one pass, returning ``book`` and 64-bit hashes in ``hash<n>`` columns.

    Each occurrence yields one non-null hash; n-grams that start at the same word usually share a row. The words are
    sorted into reading order and materialized first, so tasks that aggregate the hashes hold no lines in memory.
    """
    max_size = max(sizes)
    offset = F.col("offset")
    boundary = F.col("cut")

    def hash_ngram(n: int) -> Column:
        ngram = [F.col("run")[name] for name in word_columns(n)]
        is_new = boundary.isNull() | ((offset < boundary) & (offset + n > boundary))
        return F.when(is_new & ngram[-1].isNotNull(), F.xxhash64(*ngram)).alias(
            f"hash{n}"
        )

    ngrams = F.posexplode(sliding_ngrams("words", max_size, padded=True)).alias(
        "offset", "run"
    )
    serialized = _build_word_chunks(lines, max_size - 1).withColumn(
        "words", F.array_join("words", " ")
    )
    chunks = (
        materialize(serialized)
        .filter(F.col("words") != "")
        .withColumn("words", F.split("words", " "))
    )
    return chunks.select("book", "cut", ngrams).select("book", *map(hash_ngram, sizes))


def _build_word_chunks(lines: DataFrame, overlap: int) -> DataFrame:
    """Split each ``book`` into ``words`` arrays that together contain exactly its n-grams of size ``overlap`` + 1.

    Most chunks are passages of adjacent lines. The rest span a bucket boundary, with up to ``overlap`` words
    on either side; ``cut`` is the number of words before it. The text is read once and shuffled once.
    """
    passages = (
        lines.filter(has_word("text"))
        .groupBy("book", _stretch("line_pos", _PASSAGE_BITS).alias("slot"))
        .agg(
            F.sort_array(F.collect_list(F.struct("line_pos", "text")))["text"].alias(
                "texts"
            )
        )
    )
    passage_chunks = passages.select(
        "book",
        _tokenize_lines("texts").alias("words"),
        F.lit(None).cast("int").alias("cut"),
    )
    if overlap < 1:
        return passage_chunks

    # Every remaining line has at least one word, so ``overlap`` lines at either end provide enough words.
    edges = passages.select(
        "book",
        "slot",
        _tokenize_lines(head("texts", overlap)).alias("opening"),
        _tokenize_lines(tail("texts", overlap)).alias("closing"),
    )
    boundary_chunks = _get_boundary_words(edges, overlap).select(
        "book", F.concat("before", head("after", overlap)), F.size("before")
    )
    return passage_chunks.union(boundary_chunks)


def _tokenize_lines(texts: Column | str) -> Column:
    return words(F.concat_ws("\n", texts))


def _get_boundary_words(edges: DataFrame, overlap: int) -> DataFrame:
    """Return the words ``before`` and ``after`` each boundary between a book's buckets.

    Each level handles only the boundaries inside a parent bucket and truncates ``after`` at that bucket's
    end. An n-gram is therefore emitted exactly once, by the first level that fully contains it.
    """

    def build_boundary(bucket: Column, index: Column) -> Column:
        next_words = F.flatten(F.slice("parts", index + 2, overlap)["opening"])
        return F.struct(bucket["closing"].alias("before"), next_words.alias("after"))

    edge_struct = F.struct(
        "slot",
        head("opening", overlap).alias("opening"),
        tail("closing", overlap).alias("closing"),
    )
    level_boundaries = []
    for parent_id in [*(_stretch("slot", bits) for bits in _BOUNDARY_BITS), F.lit(0)]:
        parent_buckets = (
            edges.select("book", parent_id.alias("wider"), edge_struct.alias("rim"))
            .groupBy("book", "wider")
            .agg(F.sort_array(F.collect_list("rim")).alias("parts"))
        )
        level_boundaries.append(
            parent_buckets.select(
                "book", F.inline(F.transform("parts", build_boundary))
            )
        )
        edges = parent_buckets.select(
            "book",
            F.col("wider").alias("slot"),
            F.flatten(head("parts", overlap)["opening"]).alias("opening"),
            F.flatten(tail("parts", overlap)["closing"]).alias("closing"),
        )
    return reduce(DataFrame.unionByName, level_boundaries)
