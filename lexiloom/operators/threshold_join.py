"""Similarity self-join that finds all word pairs with a phi coefficient above a cutoff, without a cross join.

Let N be the number of non-empty sections, a and b >= a the number containing each word of a pair, and c the number
containing both. The condition phi > t implies four filters that prune candidate pairs with no false negatives:

- *Band filter.* The odds b / (N - b) are less than 1 / t^2 times a / (N - a). Words are therefore bucketed into bands
  by log odds, and each word is joined only with words in the same band or the next.
- *Prefix filter.* Each word's own frequency implies a minimum c, so the two section lists must overlap within their
  prefixes. Only the prefixes are joined.
- *Bitmap filter.* XOR-folding a word's sections into a 512-bit signature gives an upper bound on c, and hence on phi,
  that is checked in the join (Sandes et al., "Bitmap Filter", 2020). It is exact for books of up to 512 sections.
- *Count filter.* The prefixes are extended slightly. Their overlap, plus all sections after the prefix that ends
  first, is another upper bound on c, which prunes chance co-occurrences of frequent words.

For longer books, the remaining candidates are verified with exact counts, one 512-section stripe at a time. No step
groups by book alone, and the largest unit of work is one band of one stripe. Words are shuffled as bitmasks and are
exploded into sections only within that unit.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score, phi_coefficient, total
from lexiloom.operators.cooccurrence import (
    MASK_BITS,
    MASKS,
    STRIPE_SECTIONS,
    count_bits,
    build_stripe_masks,
)
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.parts import repartition_by_size
from lexiloom.runtime.scratch import materialize, release
from lexiloom.runtime.session import configured

_SIGNATURE = [f"folded_{mask}" for mask in MASKS]
# Tolerance subtracted from the cutoff in the filters, so rounding errors never drop a valid pair.
_SLACK = 1e-6
# Prefixes are extended by this fraction of the minimum overlap c.
_EXTENSION = 0.1
# Lets the join on section reuse the existing partitioning by stripe, avoiding another shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_correlations_above(
    tokens: DataFrame, min_count: int, cutoff: float
) -> DataFrame:
    """Find each book's word pairs with phi above ``cutoff``, given tokens with ``book``, ``section`` and ``word``.

    The only filter on words is a minimum of ``min_count`` occurrences in the book. Returns ``book``,
    ``item1`` < ``item2``, the number of ``sections`` containing both and their ``correlation``. A word that appears
    in every section produces no pairs.
    """
    stripes = build_recurring_word_stripes(tokens, min_count)
    candidates = materialize(generate_candidate_pairs(stripes, cutoff))
    long_book_counts = _recount(candidates.filter("is_long"), stripes.filter("is_long"))
    exact_counts = candidates.filter("not is_long").unionByName(long_book_counts)
    pairs = exact_counts.select(
        "book",
        F.least("rarer", "commoner").alias("item1"),
        F.greatest("rarer", "commoner").alias("item2"),
        F.col("shared").alias("sections"),
        phi_coefficient("shared", "a", "b", "units").alias("correlation"),
    )
    return pairs.filter(round_score("correlation") > cutoff)


def build_recurring_word_stripes(tokens: DataFrame, min_count: int) -> DataFrame:
    """Return the ``build_stripe_masks`` rows for words that occur at least ``min_count`` times in their book.

    Adds each word's section count (``holders``), signature and section count in earlier stripes (``before``).
    ``is_long`` flags books with words outside stripe 0. In all other books a word's single row holds its total
    count, so the many rare words can be filtered out before the shuffle.
    """
    masks = materialize(build_stripe_masks(tokens))
    # Materializing gives Spark accurate size statistics, so it broadcasts this table only when it is small.
    long_books = materialize(
        masks.filter("stripe != 0")
        .select("book", F.lit(True).alias("is_long"))
        .distinct()
    )
    flagged_masks = join_lookup(masks, long_books, ["book"]).fillna(False, ["is_long"])
    prefiltered_masks = flagged_masks.filter(
        F.col("is_long") | (F.col("n") >= min_count)
    )
    # A word has at most one row per 512 sections, so the window partitions stay small.
    word_window = Window.partitionBy("book", "word")
    word_stats = {
        "n": F.sum("n").over(word_window),
        "holders": F.sum("held").over(word_window),
        "before": F.sum("held").over(word_window.orderBy("stripe")) - F.col("held"),
        **{
            signature_col: F.bit_xor(mask).over(word_window)
            for mask, signature_col in zip(MASKS, _SIGNATURE)
        },
    }
    stripes = prefiltered_masks.withColumn("held", count_bits(MASKS)).withColumns(
        word_stats
    )
    recurring_stripes = materialize(
        stripes.filter(F.col("n") >= min_count).drop("n", "held")
    )
    release(masks, long_books)
    return recurring_stripes


def generate_candidate_pairs(stripes: DataFrame, cutoff: float) -> DataFrame:
    """Return the pairs that pass all filters, with an overlap upper bound ``shared``, exact unless ``is_long``."""
    if not 0 <= cutoff <= 1:
        raise ValueError(
            "the cutoff must be from 0 to 1: words that never share a section are not compared"
        )
    t = max(cutoff - _SLACK, 0)
    coverage = stripes.groupBy("book", "stripe").agg(
        count_bits([F.bit_or(mask) for mask in MASKS]).alias("covered")
    )
    words = with_group_aggregates(
        stripes, materialize(coverage), ["book"], units=F.sum("covered")
    )
    doc_freq = F.col("holders")
    num_sections = F.col("units")
    support = doc_freq / num_sections
    scaled_stddev = F.sqrt(doc_freq.cast("double") * (num_sections - doc_freq))
    band = (
        F.floor(F.log(F.try_divide(support, 1 - support)) / (-2 * math.log(t)))
        if t
        else F.lit(0)
    )
    words = words.filter(doc_freq < num_sections).withColumn("band", band)
    derived_cols = {
        "spread": scaled_stddev,
        "meetings": 1 + F.floor(_EXTENSION * t * doc_freq),
    }

    num_set_bits = stripes.agg(total(count_bits(MASKS))).first()[0]
    partition_keys = ["band", "stripe", "book"]
    replicated_words = words.withColumn(
        "band", F.explode(F.array("band", F.col("band") + 1))
    )
    left, right = (
        repartition_by_size(side, num_set_bits, *partition_keys).withColumns(
            derived_cols
        )
        for side in (replicated_words, words)
    )
    # The minimum c assumes an equally rare match for the rarer (left) word, and the rarest possible for the right.
    left = _explode_prefixes(left, doc_freq * (t + (1 - t) * support)).alias("x")
    right = _explode_prefixes(
        right, F.try_divide(doc_freq * t**2, 1 - support + t**2 * support)
    ).alias("y")
    a, b = F.col("x.holders"), F.col("y.holders")
    hamming_distance = count_bits(
        [F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}")) for name in _SIGNATURE]
    )
    max_overlap = F.least(a, F.shiftright(a + b - hamming_distance, 1))
    is_ordered = (a < b) | ((a == b) & (F.col("x.word") < F.col("y.word")))
    phi_numerator = F.col("x.units").cast("double") * max_overlap - a.cast("double") * b
    passes_bitmap_filter = phi_numerator > t * F.col("x.spread") * F.col("y.spread")
    joined = (
        left.hint("merge")
        .join(right, ["section", *partition_keys])
        .filter(is_ordered & passes_bitmap_filter)
    )
    max_suffix_length = F.greatest(
        a - F.col("x.length"), b - F.col("y.length"), F.lit(0)
    )
    pair_cols = [
        "book",
        "rarer",
        "commoner",
        "a",
        "b",
        "units",
        "is_long",
        "shared",
        "unseen",
    ]
    pairs = joined.select(
        *partition_keys,
        "x.word",
        "y.word",
        a,
        b,
        "x.units",
        "x.is_long",
        max_overlap,
        max_suffix_length,
    )
    with configured(stripes.sparkSession, _JOIN_IN_PLACE):
        stripe_counts = (
            pairs.toDF("band", "stripe", *pair_cols)
            .groupBy("band", "stripe", *pair_cols)
            .count()
        )
        stripe_counts = materialize(stripe_counts.drop("band", "stripe"))
    long_book_counts = (
        stripe_counts.filter("is_long")
        .groupBy(pair_cols)
        .agg(F.sum("count").alias("count"))
    )
    passes_count_filter = (
        phi_coefficient(F.col("count") + F.col("unseen"), "a", "b", "units") > t
    )
    return (
        stripe_counts.filter("not is_long")
        .union(long_book_counts)
        .filter(passes_count_filter)
        .drop("count", "unseen")
    )


def _explode_prefixes(words: DataFrame, overlap_threshold: Column) -> DataFrame:
    """Explode each word into one row per section in its prefix (its first ``length`` sections).

    Any overlap larger than ``overlap_threshold`` has at least ``meetings`` sections in the prefix.
    """
    mask_structs = [
        F.struct(
            F.col(mask).alias("mask"),
            (F.col("stripe") * STRIPE_SECTIONS + i * MASK_BITS).alias("first_section"),
            (F.col("before") + (count_bits(MASKS[:i]) if i else 0)).alias("passed"),
        )
        for i, mask in enumerate(MASKS)
    ]
    with_length = words.withColumn(
        "length", F.col("holders") - F.floor(overlap_threshold) - 1 + F.col("meetings")
    )
    prefix_masks = with_length.select("*", F.inline(F.array(*mask_structs))).filter(
        "mask != 0 and passed < length"
    )
    set_bits = prefix_masks.withColumn(
        "bit", F.explode(F.lit(list(range(MASK_BITS))))
    ).filter("bit_get(mask, bit) = 1")
    prefix_bits = set_bits.filter(
        f"passed + bit_count(shiftleft(mask, {MASK_BITS - 1} - bit)) <= length"
    )
    return prefix_bits.select(
        *with_length.drop(*MASKS).columns,
        (F.col("first_section") + F.col("bit")).alias("section"),
    )


def _recount(candidates: DataFrame, stripes: DataFrame) -> DataFrame:
    """Replace the upper bound in ``shared`` with the exact co-occurrence count."""

    def select_masks(word_col: str) -> DataFrame:
        return stripes.select(
            "book",
            F.col("word").alias(word_col),
            "stripe",
            F.struct(*MASKS).alias(f"{word_col}_masks"),
        )

    with_rarer_masks = join_lookup(
        candidates, select_masks("rarer"), ["book", "rarer"], "inner"
    )
    with_both_masks = join_lookup(
        with_rarer_masks,
        select_masks("commoner"),
        ["book", "commoner", "stripe"],
        "inner",
    )
    overlap = count_bits(
        [
            F.col("rarer_masks")[mask].bitwiseAND(F.col("commoner_masks")[mask])
            for mask in MASKS
        ]
    )
    return with_both_masks.groupBy(candidates.drop("shared").columns).agg(
        F.sum(overlap).alias("shared")
    )
