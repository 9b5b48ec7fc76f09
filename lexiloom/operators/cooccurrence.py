"""Phi correlation between words that share units of text.

There are two ways to count the units that two words share, and both are exact. Sections of a book are
dense, as most frequent words meet in most of them, so presence is packed into bits and counted 512 sections
at a time. Posts are sparse, so only words that really meet are ever paired.
"""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.arrays import head
from lexiloom.functions.numeric import round_score, phi_coefficient, total
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.operators.tokens import count_by
from lexiloom.runtime.parts import repartition_by_size
from lexiloom.runtime.scratch import materialize, materialize_with_metrics, release

MASK_BITS = 64
MASKS = [f"mask{place}" for place in range(8)]
STRIPE_SECTIONS = MASK_BITS * len(MASKS)

_LEADS_PER_ROW = 64
# A word that leads pairs in more posts than this has them counted by several tasks.
_POSTS_PER_LEAD = 50_000
# Partners are chosen with a cutoff that is lower by this much, so that rounding never costs a pair.
_SLACK = 1e-6


def section_correlations(
    tokens: DataFrame, min_count: int, min_share: float
) -> DataFrame:
    """Phi of every two frequent words of a book, from tokens with ``book``, ``section`` and ``word``.

    Returns ``book``, ``item1`` < ``item2`` and ``correlation``, also for words that never meet. A word
    needs ``min_share`` of its book's tokens, so a book keeps at most 1 / min_share words however long it
    is. That bounds both the result and the work on each stripe of sections.
    """
    if min_share <= 0:
        raise ValueError(
            "min_share must be positive, or the pairs of a long book would have no bound"
        )
    presence = _build_presence_masks(tokens, min_count, min_share)
    return _correlate_pairs(
        presence, presence, F.col("first.word") < F.col("second.word")
    )


def seed_correlations(
    tokens: DataFrame, seeds: Sequence[str], min_count: int
) -> DataFrame:
    """Phi of each seed word, ``item1``, with every other recurring word of the same book, ``item2``."""
    presence = _build_presence_masks(tokens, min_count, min_share=0)
    seeded = presence.filter(F.col("word").isin(*seeds))
    return _correlate_pairs(
        seeded, presence, F.col("first.word") != F.col("second.word")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Give every pair twice, once with ``item1`` and ``item2`` exchanged."""
    carried = [name for name in pairs.columns if name not in ("item1", "item2")]
    exchanged = F.struct(F.col("item2").alias("item1"), F.col("item1").alias("item2"))
    return pairs.select(
        *carried, F.inline(F.array(F.struct("item1", "item2"), exchanged))
    ).select(*pairs.columns)


def count_bits(masks: Sequence[Column | str]) -> Column:
    return reduce(operator.add, map(F.bit_count, masks))


def _build_presence_masks(
    tokens: DataFrame, min_count: int, min_share: float
) -> DataFrame:
    """For each book, kept word and stripe: bit masks of the sections that hold the word.

    ``holders`` counts the word's sections in the whole book, and ``sections`` those with any kept word.
    ``is_long`` tells whether the book has more than one stripe.
    """
    kept = materialize(
        _filter_frequent_words(
            materialize(build_stripe_masks(tokens)), min_count, min_share
        )
    )
    covered = kept.groupBy("book", "stripe").agg(
        count_bits([F.bit_or(mask) for mask in MASKS]).alias("covered")
    )
    words = kept.groupBy("book", "word").agg(
        F.sum(count_bits(MASKS)).alias("holders"), F.min("stripe").alias("debut")
    )
    # Every word gets a row in stripe 0, blank if need be, so that words that never meet are paired too.
    blanks = words.filter(F.col("debut") != 0).select("book", "word")
    rows = kept.unionByName(blanks, allowMissingColumns=True).fillna(0)
    counted = join_lookup(rows, words.drop("debut"), ["book", "word"])
    book_figures = {
        "sections": F.sum("covered"),
        "is_long": F.some(F.col("stripe") != 0),
    }
    return materialize(
        with_group_aggregates(counted, covered, ["book"], **book_figures)
    )


def build_stripe_masks(tokens: DataFrame) -> DataFrame:
    """For each book, word and ``stripe`` of sections: its occurrences ``n``, and ``MASKS`` of its sections."""
    section = F.col("section")
    place = F.floor(F.pmod(section, F.lit(STRIPE_SECTIONS)) / MASK_BITS)
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(section, F.lit(MASK_BITS)).cast("int"),
    )
    return tokens.groupBy(
        "book", "word", F.floor(section / STRIPE_SECTIONS).alias("stripe")
    ).agg(
        F.count("*").alias("n"),
        *[
            F.bit_or(F.when(place == index, bit).otherwise(0)).alias(mask)
            for index, mask in enumerate(MASKS)
        ],
    )


def _filter_frequent_words(
    striped: DataFrame, min_count: int, min_share: float
) -> DataFrame:
    frequent = (
        striped.groupBy("book", "word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    if share := Fraction(str(min_share)):
        with_total = with_group_aggregates(
            frequent, striped, ["book"], total=F.sum("n")
        )
        frequent = with_total.filter(
            F.col("n") * share.denominator >= F.col("total") * share.numerator
        )
    return join_lookup(striped.drop("n"), frequent, ["book", "word"], "left_semi")


def _correlate_pairs(
    firsts: DataFrame, seconds: DataFrame, wanted: Column
) -> DataFrame:
    entry = F.struct("word", "holders", *MASKS)
    met = join_lookup(
        seconds.select("book", "stripe", "sections", "is_long", entry.alias("second")),
        firsts.select("book", "stripe", entry.alias("first")),
        ["book", "stripe"],
        "inner",
    )
    stripes = met.filter(wanted).select(
        "book",
        "sections",
        "is_long",
        F.col("first.word").alias("item1"),
        F.col("second.word").alias("item2"),
        F.col("first.holders").alias("a"),
        F.col("second.holders").alias("b"),
        count_bits(
            [F.col("first")[mask].bitwiseAND(F.col("second")[mask]) for mask in MASKS]
        ).alias("shared"),
    )
    # Most books fit into one stripe. Their pairs are already complete and are never shuffled.
    added_up = (
        stripes.filter("is_long")
        .groupBy(stripes.drop("shared").columns)
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = stripes.filter("NOT is_long").unionByName(added_up)
    return pairs.select(
        "book",
        "item1",
        "item2",
        phi_coefficient("shared", "a", "b", "sections").alias("correlation"),
    )


def post_correlations(
    tokens: DataFrame,
    min_count: int,
    cutoff: float | None = None,
    per: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Phi of the recurring words that share a post, from tokens with ``id`` and ``word``.

    Returns ``item1`` < ``item2``, the ``posts`` that hold both and their ``correlation``, if it is defined
    and above ``cutoff``. Three things keep the pairing small without changing the result:

    - posts with the same words, such as reposts, are paired once and carry a weight;
    - a rare and a common word are skipped if even sharing all the rare word's posts would miss the cutoff;
    - a long post is cut into pieces that different tasks pair up.

    Pairs are counted in the task of their rarer word. Both listing and counting them get as many tasks as the pairs
    need. With ``counted``, the tokens already are one row per post and word, with its occurrences ``n``.
    """
    if cutoff is not None and cutoff < 0:
        raise ValueError(
            "the cutoff cannot be negative: words that never share a post are not compared"
        )
    counts = tokens if counted else count_by(tokens, *per, "id", "word")
    cells, stored = materialize_with_metrics(counts, cells=F.count("*"))
    size = F.size("piece").cast("bigint")
    leading = F.least(size, F.lit(_LEADS_PER_ROW))
    in_piece = F.shiftright(leading * (2 * size - leading - 1), 1)
    pieces, planned = materialize_with_metrics(
        _build_word_suffixes(cells, stored.cells, min_count, per), pairs=total(in_piece)
    )
    release(cells)

    def qualifies(shared: Column | str, partner_holders: Column | str) -> Column:
        correlation = phi_coefficient(shared, "a", partner_holders, "units")
        return (
            correlation.isNotNull()
            if cutoff is None
            else round_score(correlation) > cutoff
        )

    # Stored, these few totals have a true size, so the pieces are not shuffled by group to meet them.
    posts = materialize(
        pieces.filter(F.col("start") == 1)
        .groupBy(*per)
        .agg(F.sum("copies").alias("posts"))
    )
    pieces = with_group_aggregates(pieces, posts, per, units=F.sum("posts"))
    # A piece unfolds into many times its size, and the task that lists its pairs holds them until they are shuffled.
    listed = _find_candidate_partners(
        repartition_by_size(pieces, planned.pairs, "lot"), cutoff or 0, per
    )
    dealt = repartition_by_size(listed, planned.pairs, *per, "rarer", "share")
    pair = [*per, "rarer", "commoner", "a", "b", "units"]
    pairs = (
        dealt.select("*", F.inline("partners").alias("b", "commoner"))
        .groupBy(*pair, "share")
        .agg(F.sum("copies").alias("posts"))
        .filter((F.col("a") > _POSTS_PER_LEAD) | qualifies("posts", "b"))
        .groupBy(*pair)
        .agg(F.sum("posts").alias("posts"))
        .filter(qualifies("posts", "b"))
    )
    items = F.least("rarer", "commoner").alias("item1"), F.greatest(
        "rarer", "commoner"
    ).alias("item2")
    return pairs.select(
        *per,
        *items,
        "posts",
        phi_coefficient("posts", "a", "b", "units").alias("correlation"),
    )


def _find_candidate_partners(
    pieces: DataFrame, cutoff: float, per: Sequence[str]
) -> DataFrame:
    """For each ``rarer`` word that leads in a piece: the ``partners`` after it that could reach the cutoff with it.

    If all of its ``a`` posts held the partner too, phi² would be a (N - b) / (b (N - a)). That bounds b.
    """
    a, units = F.col("a"), F.col("units")
    bound = a.cast("double") * units / (a + max(cutoff - _SLACK, 0) ** 2 * (units - a))

    def within_reach(partner: Column) -> Column:
        return partner["holders"] <= F.least(F.ceil(bound), units - 1)

    leads = pieces.select(
        "*", F.posexplode(head("piece", _LEADS_PER_ROW)).alias("offset", "first")
    )
    leads = leads.withColumns(
        {"rarer": F.col("first.word"), "a": F.col("first.holders")}
    )
    # Words are in order of rarity, so a lead has partners only if the next word is one.
    leads = leads.filter(within_reach(F.get("piece", F.col("offset") + 1)))
    partners = F.filter(
        F.slice("piece", F.col("offset") + 2, F.size("piece")), within_reach
    )
    share = F.pmod("lot", F.ceil(a / _POSTS_PER_LEAD))
    return leads.select(
        *per,
        "units",
        "copies",
        "rarer",
        "a",
        share.alias("share"),
        partners.alias("partners"),
    )


def _build_word_suffixes(
    cells: DataFrame, size: int, min_count: int, per: Sequence[str]
) -> DataFrame:
    """The posts' lists of recurring words, rarest first, from a ``start`` on, each distinct one with its ``copies``.

    The first words of such a ``piece`` lead the pairs with all that follow them. ``lot`` is a hash of it.
    """
    recurring = (
        cells.groupBy(*per, "word")
        .agg(F.sum("n").alias("occurrences"), F.count("*").alias("holders"))
        .filter(F.col("occurrences") >= min_count)
    )
    # A task holds one row for each of its recurring words, where a merge join would sort all their occurrences.
    kept = join_lookup(cells, recurring.hint("shuffle_hash"), [*per, "word"], "inner")
    return (
        repartition_by_size(kept, size, *per, "id")
        .groupBy(*per, "id")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "word"))).alias("entries"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("entries"), F.lit(_LEADS_PER_ROW))),
        )
        .groupBy(
            *per,
            "start",
            F.slice("entries", F.col("start"), F.size("entries")).alias("piece"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("lot", F.hash("piece"))
    )
