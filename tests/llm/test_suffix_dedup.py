"""All test texts in this module are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest

from lexiloom.llm import suffix_dedup as module
from lexiloom.llm.jobs import suffix_dedup
from lexiloom.llm.suffix_dedup import (
    PassageThreshold,
    RepeatSearchConfig,
    find_repeated_spans,
    remove_repeats,
    report_repeats,
)
from tests.building import make_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_column_by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)


def assert_matches_brute_force(docs_df, search):
    rows = find_repeated_spans(docs_df, search).collect()
    assert len(rows) == docs_df.count()
    for row, spans in zip(
        rows, brute_force.repeated_spans([row.text for row in rows], search.min_bytes)
    ):
        assert (list(map(tuple, row.spans)), row.kept) == (
            spans,
            brute_force.without(row.text, spans),
        )
    return rows


def test_job_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    texts, expected = table["text"].to_pylist(), []
    for doc_id, text, spans in zip(
        table["doc_id"].to_pylist(), texts, brute_force.repeated_spans(texts, 400)
    ):
        num_bytes = len(text.encode())
        deduplicated = brute_force.without(text, spans)
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    result = collect_sorted_rows(suffix_dedup(spark, data_dir))
    assert [row[:5] for row in result] == expected
    assert [row[5] for row in result] == brute_force.count_repeated_words(texts, 51)


def test_repeated_runs_of_short_words_are_reported_and_removed(spark):
    long_word = "x" * 20 + "y" * 20
    texts = [
        "1 a b c d e f 1",
        "2 a  b\nc d e f",
        "3 b c d e f 3",
        f"4 {long_word}4",
        f"5{long_word} a b c d e f 5",
        "",
        None,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "ranges ranges_ n_repeated_words"
    )
    report_df = report_repeats(
        docs_df, RepeatSearchConfig(min_bytes=40), min_words=6
    ).select("doc_id", "n_repeated_words", "text")
    expected = [
        (6, "1  1"),
        (6, "2 "),
        (0, texts[2]),
        (0, "4 4"),
        (6, "5  5"),
        (0, ""),
        (0, None),
    ]
    assert [row[1:] for row in collect_sorted_rows(report_df)] == expected


def test_handles_edge_case_rows_with_small_shards_and_spilling(spark):
    rng = random.Random(1)
    passage = generate_random_text(rng, 20, "aäb€")
    repeated_text = generate_random_text(rng, 30)
    base_text = generate_random_text(rng, 30)
    texts = [
        None,
        "",
        "short",
        "x" * 40,
        "y" * 41,
        "abc" * 3000,
        "\0" * 500,
        f"{repeated_text}|{repeated_text}",
    ]
    # Boundary cases: one byte below min_bytes, exactly min_bytes, and a passage split across adjacent documents.
    texts += [
        base_text,
        f"<{base_text[:39]}>",
        f"<{base_text[50:90]}>",
        base_text[100:120],
        base_text[120:145],
    ]
    texts += [
        generate_random_text(rng, 9)
        + passage[rng.randrange(40) :]
        + generate_random_text(rng, 9)
        for _ in range(20)
    ]
    duplicate_row = 99, generate_random_text(rng, 20)
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (99, generate_random_text(rng, 20)),
        (None, passage),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "source ranges result spans kept data"
    )
    result = assert_matches_brute_force(
        docs_df, RepeatSearchConfig(min_bytes=40, shard_bytes=3000, memory_bytes=2000)
    )
    assert {(row.source, row.ranges, row.result, row.data) for row in result} == {
        ("theirs",) * 4
    }


def test_passage_in_many_contexts_is_split_by_longer_anchors(spark, monkeypatch):
    calls = []
    original_repeated_ranges = module._repeated_ranges
    monkeypatch.setattr(
        module,
        "_repeated_ranges",
        lambda *args: calls.append(1) or original_repeated_ranges(*args),
    )
    rng = random.Random(2)
    passage = generate_random_text(rng, 25)
    texts = [
        generate_random_text(rng, 12, "ab")
        + passage
        + generate_random_text(rng, 12, "ab")
        for _ in range(60)
    ]
    assert_matches_brute_force(
        documents(spark, texts), RepeatSearchConfig(min_bytes=100, max_variants=3)
    )
    assert len(calls) == 3


def test_finds_repeats_through_end_of_very_long_text(spark):
    long_text = random.Random(3).randbytes(700_000).hex()
    spans = collect_column_by_id(
        find_repeated_spans(
            documents(
                spark,
                [
                    long_text,
                    long_text[2**20 - 200 : 2**20 + 500] + "|" + long_text[-400:],
                ],
            )
        ),
        "spans",
    )
    assert spans[0] == [
        {"start": 2**20 - 200, "end": 2**20 + 500},
        {"start": len(long_text) - 400, "end": len(long_text)},
    ]


def test_removal_preserves_valid_utf8_and_keeps_short_spans(spark):
    few_words = "abcdefghijklmnopqrst"
    many_words = "a b c d e f g h i j "
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    texts = [
        f"1{many_words}é1",
        f"2{many_words}è2",
        f"3{few_words}3",
        f"4{few_words}4",
        None,
        "",
    ]
    deduplicated_df = remove_repeats(
        documents(spark, texts),
        RepeatSearchConfig(min_bytes=16),
        PassageThreshold(min_bytes=30, min_words=8),
    )
    assert collect_column_by_id(deduplicated_df, "text") == ["11", "22", *texts[2:]]


def test_handles_empty_input(spark):
    assert (
        find_repeated_spans(documents(spark, [])).collect()
        == report_repeats(documents(spark, [])).collect()
        == []
    )


def test_rejects_too_small_min_bytes():
    with pytest.raises(ValueError, match="min_bytes"):
        RepeatSearchConfig(min_bytes=4)
