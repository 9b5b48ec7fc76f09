"""Detects benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are converted to templates and joined on the hashes of their token windows. Matching windows that place an
item at the same offset in a document form an *alignment*. An alignment counts only if its slots are filled
consistently: each name or quantity in the item must map to a single value in the document. Everything runs in
Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.columns import unique_column_name, with_struct_fields
from lexiloom.llm.templates import (
    NAME,
    PLACEHOLDERS,
    token_rarity,
    to_template,
    tokens_of,
)
from lexiloom.operators.joins import join_lookup, alias_columns
from lexiloom.runtime.scratch import materialize, release

_TEXT_KEY = ["doc_id", "text_hash"]
_PAIR_KEY = [*_TEXT_KEY, "item_id", "item_tokens"]
# Bits of evidence for a slot with a different value of the same type, and the maximum number of such slots counted.
_SLOT_BITS, _TELLING_SLOTS = 3, 3


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for leak detection.

    A document leaks an item if consistent alignments cover ``min_tokens`` of its tokens or a ``min_coverage`` fraction.
    Windows have ``window`` tokens, or span the whole item if it is shorter. A window with fewer than ``min_literals``
    non-placeholder tokens is *generic*: its template would match unrelated texts. It can match verbatim anywhere, but
    as a template only within an alignment found by another window, unless the item has no more specific window.
    Within an alignment, a name may also match any other word, so that lowercased names are detected.
    The rarity of the unchanged tokens, plus a small bonus for changed slots, must total at least ``min_evidence`` bits.
    An alignment's consistency is 1 if slot values map one-to-one, and must be at least ``min_consistency``.
    Up to ``max_broadcast`` window hashes are broadcast; larger benchmarks use a shuffle join instead.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8
    min_evidence: int = 28
    max_broadcast: int = 10_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per text and leaked item, with texts keyed by ``doc_id`` and ``text_hash``.

    The other columns are ``item_id``, ``n_tokens`` (covered item tokens), ``coverage`` (covered fraction) and
    ``reparameterised`` (whether any slot value changed). Verbatim copies are always detected, except for the items
    returned by ``find_unsearchable_items``.
    """
    item_windows = materialize(_build_item_windows(benchmark, search))
    spec_counts = {
        (width, verbatim): count
        for width, verbatim, count in item_windows.groupBy("width", "verbatim")
        .count()
        .collect()
    }
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    text_windows = _build_text_windows(texts, sorted(spec_counts))
    if sum(spec_counts.values()) <= search.max_broadcast:
        text_windows = text_windows.join(
            F.broadcast(item_windows.select("window").distinct()), "window", "left_semi"
        )
    matches = materialize(_align_matches(text_windows.join(item_windows, "window")))
    extended = _extend_matches(
        texts,
        item_windows.filter(F.col("verbatim") | F.array_contains("shape", NAME)),
        matches,
    )

    token_aggs = _union_arrays("covered"), _union_arrays("unchanged")
    alignments = (
        matches.union(extended)
        .groupBy(*_PAIR_KEY, "lowered", "shift", "kind")
        .agg(*token_aggs, _union_arrays("fillings"))
    )
    n_distinct_values = F.least(
        *(
            F.size(F.array_distinct(F.col("fillings")[side]))
            for side in ("ours", "theirs")
        )
    )
    consistent = alignments.filter(
        n_distinct_values >= search.min_consistency * F.size("fillings") - 1e-9
    )
    has_changed_slot = F.exists("fillings", lambda slot: slot["ours"] != slot["theirs"])
    merged = consistent.groupBy(*_PAIR_KEY).agg(
        *token_aggs, F.bool_or(has_changed_slot).alias("reparameterised")
    )
    scored = merged.withColumns(
        {
            "n_tokens": F.size("covered"),
            "coverage": F.size("covered") / F.col("item_tokens"),
        }
    )
    meets_coverage = (F.col("n_tokens") >= search.min_tokens) | (
        F.col("coverage") >= search.min_coverage
    )
    slot_bits = _SLOT_BITS * F.least(
        F.col("n_tokens") - F.size("unchanged"), F.lit(_TELLING_SLOTS)
    )
    meets_evidence = (
        F.aggregate("unchanged", slot_bits, lambda bits, token: bits + token[1])
        >= search.min_evidence
    )
    # A two-word name becomes two tokens in the lowercased variant, which is then scored separately.
    best_leak = F.max(F.struct("coverage", "n_tokens", "reparameterised")).alias("leak")
    by_item = (
        scored.filter(meets_coverage & meets_evidence)
        .groupBy(*_TEXT_KEY, "item_id")
        .agg(best_leak)
    )
    leaks = materialize(by_item.select(*_TEXT_KEY, "item_id", "leak.*"))
    release(item_windows, matches)
    return leaks


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of leaked items ``n_items``, and details of the highest-coverage leak.

    The details are ``item_id``, ``coverage`` and ``reparameterised``; ties go to the smaller item id. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Long texts are not truncated. Each row is evaluated
    on its own text, so ids may be null or duplicated. Empty input gives empty output. Other columns pass through,
    unless they share a name with a result column.
    """
    key_col = unique_column_name(docs, "key")
    summary_col = unique_column_name(docs, "finding")
    best_leak = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    by_text = find_leaks(docs, benchmark, search).groupBy(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    summaries = materialize(
        by_text.agg(
            F.struct(F.count("*").alias("n_items"), best_leak.alias("best")).alias(
                summary_col
            )
        )
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    summary = F.col(summary_col)
    result = F.struct(
        summary.isNotNull().alias("contaminated"),
        F.coalesce(summary["n_items"], F.lit(0)).alias("n_items"),
        summary["best"]["item_id"].alias("item_id"),
        F.coalesce(summary["best"]["coverage"], F.lit(0.0)).alias("coverage"),
        F.coalesce(summary["best"]["reparameterised"], F.lit(False)).alias(
            "reparameterised"
        ),
    )
    return with_struct_fields(keyed_docs.join(summaries, key_col, "left"), result).drop(
        key_col, summary_col
    )


def find_unsearchable_items(
    benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return benchmark rows with too little evidence to rule out a chance match, such as 'Yes.'; they never match."""
    return benchmark.filter(
        F.coalesce(_total_rarity(tokens_of(F.lower("text"))), F.lit(0))
        < search.min_evidence
    )


def _build_item_windows(benchmark: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Explode each item into token windows with their ``words`` and template (``shape``).

    A lowercased variant of each item (``lowered``) matches uncased texts. ``window`` is the join key: the hash of the
    template, or of the words for ``verbatim`` rows.
    """
    variants = F.explode(F.array_distinct(F.array("text", F.lower("text"))))
    items = benchmark.select("item_id", variants.alias("text")).distinct()
    items = _with_tokens_and_template(
        items.withColumn("lowered", F.col("text") == F.lower("text"))
    )
    items = items.filter(
        (F.size("tokens") > 0) & (_total_rarity(F.col("tokens")) >= search.min_evidence)
    )
    width = F.least(F.size("tokens"), F.lit(search.window))
    starts = F.sequence(F.lit(1), F.size("tokens") - width + 1)
    literal_counts = F.transform(
        starts,
        lambda start: width
        - F.size(F.filter(F.slice("template", start, width), _is_placeholder)),
    )
    slot_rarities = F.zip_with(
        "tokens",
        "template",
        lambda token, shape: F.when(_is_placeholder(shape), token_rarity(token)),
    )
    evidence_after_one_change = (
        _total_rarity(F.col("tokens")) - F.array_min(slot_rarities) + _SLOT_BITS
    )
    allow_generic = (F.array_max(literal_counts) < search.min_literals) & (
        evidence_after_one_change >= search.min_evidence
    )
    hashes = {
        "patterns": _token_hashes(F.lit(False)),
        "spellings": _token_hashes(F.lit(True)),
    }
    windows = items.withColumns(
        {"width": width, "literals": literal_counts, "terse": allow_generic, **hashes}
    )

    n_literals = F.col("literals")[F.col("at")]
    generic_modes = F.when(
        F.col("terse") & (n_literals > 0), F.lit([True, False])
    ).otherwise(F.lit([True]))
    match_modes = F.when(n_literals < search.min_literals, generic_modes).otherwise(
        F.lit([False])
    )
    return (
        windows.withColumn("at", _explode_window_starts())
        .withColumn("verbatim", F.explode(match_modes))
        .select(
            "item_id",
            "lowered",
            "width",
            "verbatim",
            F.size("tokens").alias("item_tokens"),
            F.col("at").alias("item_at"),
            F.transform(_slice("tokens"), lambda token: F.lower(token)).alias("words"),
            _slice("template").alias("shape"),
            F.xxhash64(
                F.when(F.col("verbatim"), _slice("spellings")).otherwise(
                    _slice("patterns")
                )
            ).alias("window"),
        )
    )


def _align_matches(window_pairs: DataFrame) -> DataFrame:
    """Compute the offset (``shift``), ``covered`` item positions and slot values (``fillings``) of each window match.

    ``unchanged`` lists the covered positions that match the text verbatim, each with its token's rarity.
    """

    def align_token(item_token: Column, index: Column) -> Column:
        text_token = F.lower(F.get("found", index))
        shape = F.col("shape")[index]
        # At either end of a copied item, an adjacent capitalized word can be tokenized as part of the name.
        is_merged = text_token.endswith(
            F.concat(F.lit(" "), item_token)
        ) | text_token.startswith(F.concat(item_token, F.lit(" ")))
        text_value = F.when((shape == NAME) & is_merged, item_token).otherwise(
            text_token
        )
        fields = {
            "place": F.col("item_at") + index,
            "slot": _is_placeholder(shape),
            "ours": item_token,
            "theirs": text_value,
        }
        return F.struct(*alias_columns(fields))

    slots = F.filter("cells", lambda pair: pair["slot"])
    unchanged = F.filter("cells", lambda pair: pair["ours"] == pair["theirs"])
    return window_pairs.withColumn("cells", F.transform("words", align_token)).select(
        *_PAIR_KEY,
        "lowered",
        (F.col("at") - F.col("item_at")).alias("shift"),
        F.when(F.col("verbatim"), "verbatim").otherwise("template").alias("kind"),
        F.col("cells.place").alias("covered"),
        F.transform(slots, lambda pair: pair.dropFields("place", "slot")).alias(
            "fillings"
        ),
        F.transform(
            unchanged, lambda pair: F.array(pair["place"], token_rarity(pair["ours"]))
        ).alias("unchanged"),
    )


def _extend_matches(
    texts: DataFrame, extension_windows: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the template alignments in ``matches``, extended with the ``extension_windows`` matching at that offset.

    In these windows a name may match any word. Extended alignments have their own ``kind``, so an inconsistent
    extension does not invalidate the original alignment.
    """
    aligned = matches.filter("kind = 'template'")
    variant_key = ["item_id", "item_tokens", "lowered"]
    coverage = aligned.groupBy(*_TEXT_KEY, *variant_key, "shift").agg(
        _union_arrays("covered")
    )
    candidates = join_lookup(
        coverage.filter(F.size("covered") < F.col("item_tokens")),
        extension_windows,
        variant_key,
        "inner",
    )
    positions = F.sequence("item_at", F.col("item_at") + F.col("width") - 1)
    candidates = candidates.filter(
        F.size(F.array_except(positions, "covered")) > 0
    ).withColumn("at", F.expr("shift + item_at"))
    # The collected list is bounded by the lengths of the text and of the items it matches.
    by_text = (
        candidates.filter("at >= 0")
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list(F.struct("at", *extension_windows.columns)).alias("wanted"))
    )
    window_pairs = _with_tokens_and_template(
        join_lookup(texts, materialize(by_text), _TEXT_KEY, "inner")
    ).select("*", F.inline("wanted"))

    def tokens_match(item_token: Column, text_token: Column) -> Column:
        return (item_token == text_token) | (
            (item_token == NAME) & ~_is_placeholder(text_token)
        )

    extensions = window_pairs.filter(
        F.forall(
            F.zip_with("shape", _slice("template"), tokens_match),
            lambda is_match: is_match,
        )
    )
    return aligned.union(
        _align_matches(extensions.withColumn("found", _slice("tokens")))
    ).withColumn("kind", F.lit("extended"))


def _build_text_windows(
    texts: DataFrame, window_specs: list[tuple[int, bool]]
) -> DataFrame:
    """Return one row per window spec and start offset (``at``), with its tokens (``found``) and hash (``window``).

    Each spec is a ``(width, verbatim)`` pair, where ``verbatim`` hashes the words instead of their template.
    """
    widths = F.lit([spec[0] for spec in window_specs])
    verbatim = F.lit([spec[1] for spec in window_specs])
    spec_array = F.arrays_zip(
        widths.cast("array<int>").alias("width"),
        verbatim.cast("array<boolean>").alias("verbatim"),
    )
    hashed = (
        _with_tokens_and_template(texts)
        .select("*", F.inline(spec_array))
        .withColumn("hashes", _token_hashes(F.col("verbatim")))
    )
    windows = hashed.withColumn("at", _explode_window_starts()).withColumn(
        "window", F.xxhash64(_slice("hashes"))
    )
    return windows.select(*_TEXT_KEY, "window", "at", _slice("tokens").alias("found"))


def _with_tokens_and_template(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tokens", tokens_of(F.col("text"))).withColumn(
        "template", to_template(F.col("tokens"))
    )


def _token_hashes(verbatim: Column) -> Column:
    word_hashes = F.transform(
        "tokens", lambda token: F.xxhash64(F.substring_index(F.lower(token), " ", -1))
    )
    return F.when(verbatim, word_hashes).otherwise(
        F.transform("template", lambda token: F.xxhash64(token))
    )


def _is_placeholder(shape: Column) -> Column:
    return shape.isin(*PLACEHOLDERS)


def _total_rarity(tokens: Column) -> Column:
    return F.aggregate(tokens, F.lit(0), lambda bits, token: bits + token_rarity(token))


def _explode_window_starts() -> Column:
    last_start = F.size("tokens") - F.col("width")
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _slice(column: str) -> Column:
    return F.slice(column, F.col("at") + 1, F.col("width"))


def _union_arrays(column: str) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each group is one text-item pair, bounding the size."""
    return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)
