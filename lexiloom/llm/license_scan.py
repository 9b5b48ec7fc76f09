"""Detect licences and rights notices with prioritised signature rules, in Spark SQL and without a shuffle.

A keyword prefilter skips texts with no rule keyword after one set lookup per word. At each keyword occurrence, that
keyword's rules are evaluated on the context window in descending priority, and the first match becomes a detection.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.columns import ascii_lower, text_or_empty
from lexiloom.llm.license_signatures import NOTICE, SIGNATURES, Signature

# Phrases that are always reported with their labels, regardless of which signature rules match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Number of context words on each side of a keyword, sized to fit the longest signature.
CONTEXT_WORDS = 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``phrases``, ``detections``, their sorted ``labels``, and ``score``.

    Words are split on non-alphanumeric ASCII characters and indexed from 0. Elements of ``phrases`` and ``detections``
    have a ``label``, a ``priority`` and a word span from ``start`` to ``end`` (exclusive). A detection is suppressed
    if it is strictly contained in another. For partially overlapping or identical spans, the lower priority is
    suppressed; if both span and priority are equal, the detection with the earlier keyword is kept. The score is the
    highest remaining priority divided by 100, or 0 if nothing matches.

    Null text is treated as empty, and the cost is linear in text length. Rows are scanned independently, so ids may
    be null or duplicated. Empty input produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    rules_by_keyword = defaultdict(list)
    for signature in sorted(signatures, key=lambda signature: -signature.priority):
        rules_by_keyword[signature.keyword].append(signature)
    keywords = _to_sql_literals(
        sorted({*rules_by_keyword, *map(_longest_word, phrases)})
    )

    words = docs.select(
        "doc_id",
        F.regexp_extract_all(
            ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
        ).alias("words"),
    )
    positions = F.expr(
        f"filter(sequence(0, size(words) - 1), place -> words[place] IN ({keywords}))"
    )
    prefiltered = F.when(
        F.arrays_overlap("words", F.expr(f"array({keywords})")), positions
    ).otherwise(F.array())
    scanned = words.withColumn("places", prefiltered).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_positions(phrases).alias("phrases"),
        _match_signatures(rules_by_keyword).alias("detections"),
    )
    all_matches = F.concat("phrases", "detections")
    score = F.coalesce(F.array_max(all_matches["priority"]), F.lit(0)) / 100
    resolved = scanned.withColumn("detections", _drop_suppressed(F.col("detections")))
    return resolved.withColumns(
        {"labels": F.sort_array(F.array_distinct(all_matches["label"])), "score": score}
    )


def _find_phrase_positions(phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: str, label: str) -> Column:
        words = phrase.split()
        starts = F.transform(
            "places", lambda position: position - words.index(_longest_word(phrase))
        )
        starts = F.filter(
            starts,
            lambda start: (start >= 0)
            & (F.slice("words", start + 1, len(words)) == F.lit(words)),
        )
        return F.transform(
            starts,
            lambda start: _detection_struct(
                F.lit(label), F.lit(NOTICE), start, start + len(words)
            ),
        )

    empty_array = F.array().cast(
        "array<struct<label: string, priority: int, start: long, end: long>>"
    )
    return F.concat(
        empty_array,
        *(find_occurrences(phrase, label) for phrase, label in phrases.items()),
    )


def _match_signatures(rules_by_keyword: Mapping[str, Sequence[Signature]]) -> Column:
    """Return at most one detection per keyword occurrence, ordered by keyword position."""

    def build_context(position: Column) -> Column:
        window_start = F.greatest(position - CONTEXT_WORDS, F.lit(0))
        prefix = F.array_join(
            F.slice("words", window_start + 1, position - window_start), " "
        )
        suffix = F.array_join(F.slice("words", position + 1, CONTEXT_WORDS + 1), " ")
        text = F.concat(F.lit(" "), prefix, F.lit(" @"), suffix)
        return F.struct(
            position.alias("place"),
            F.col("words")[position].alias("keyword"),
            text.alias("text"),
        )

    def to_when_clause(rule: Signature) -> str:
        regex = _to_sql_literals([f" ({rule.pattern})(?: |$)"])
        label = _to_sql_literals([rule.label])
        fields = f"'label', {label}, 'priority', {rule.priority:d}, 'pattern', {regex}"
        return f"WHEN near.text RLIKE {regex} THEN named_struct({fields})"

    def to_detection(hit: Column) -> Column:
        matched = F.regexp_substr(hit["near"]["text"], hit["rule"]["pattern"])
        start = hit["near"]["place"] - F.regexp_count(
            F.substring_index(matched, "@", 1), F.lit("[^ ]+")
        )
        end = start + F.regexp_count(matched, F.lit("[^ ]+"))
        return _detection_struct(
            hit["rule"]["label"], hit["rule"]["priority"], start, end
        )

    # A single SQL expression is much faster to build than a thousand Column objects.
    when_clauses = {
        keyword: " ".join(map(to_when_clause, rules))
        for keyword, rules in rules_by_keyword.items()
    }
    cases = " ".join(
        f"WHEN {_to_sql_literals([keyword])} THEN CASE {sql} END"
        for keyword, sql in when_clauses.items()
    )
    match_rule = F.expr(
        f"near -> named_struct('near', near, 'rule', CASE near.keyword {cases} END)"
    )
    hits = F.call_function(
        "transform", F.transform("places", build_context), match_rule
    )
    return F.transform(
        F.filter(hits, lambda hit: hit["rule"].isNotNull()), to_detection
    )


def _drop_suppressed(detections: Column) -> Column:
    def should_keep(current: Column, index: Column) -> Column:
        def is_suppressed_by(other_index: Column) -> Column:
            other = detections[other_index]
            within_other = (other["start"] <= current["start"]) & (
                current["end"] <= other["end"]
            )
            contains_other = (current["start"] <= other["start"]) & (
                other["end"] <= current["end"]
            )
            overlaps = (other["start"] < current["end"]) & (
                current["start"] < other["end"]
            )
            is_later_duplicate = (
                within_other
                & (other["priority"] == current["priority"])
                & (other_index < index)
            )
            outranked = (
                overlaps & (other["priority"] > current["priority"])
                | is_later_duplicate
            )
            return F.when(within_other != contains_other, within_other).otherwise(
                outranked
            )

        # Overlapping detections have nearby keywords, so only neighbouring array elements need to be checked.
        radius = 2 * CONTEXT_WORDS
        neighbours = F.sequence(
            F.greatest(index - radius, F.lit(0)),
            F.least(index + radius, F.size(detections) - 1),
        )
        return ~F.exists(neighbours, is_suppressed_by)

    return F.filter(detections, should_keep)


def _detection_struct(
    label: Column, priority: Column, start: Column, end: Column
) -> Column:
    span = start.cast("long").alias("start"), end.cast("long").alias("end")
    return F.struct(label.alias("label"), priority.alias("priority"), *span)


def _longest_word(phrase: str) -> str:
    return max(phrase.split(), key=len)


def _to_sql_literals(values: Sequence[str]) -> str:
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
