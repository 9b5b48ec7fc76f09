"""Test TF-IDF on inputs with one document per row."""

import math

import pytest

from lexiloom.operators import frequency
from tests.building import make_df, collect_sorted_rows


def test_counts_terms_without_shuffle_and_weights_rare_words_correctly(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(frequency, "_COMMON_WORDS", 1)
    long_word = "z" * 100
    texts_df = make_df(
        spark,
        "id int, text string",
        enumerate(["a b b", f"a b {long_word} {long_word}", "a", None, "?"]),
    )
    idf_b = math.log(3 / 2)
    expected = [
        (0, "a", 1, 0),
        (0, "b", 2, idf_b * 2 / 3),
        (1, "a", 1, 0),
        (1, "b", 1, idf_b / 4),
    ]
    expected += [(1, long_word, 2, math.log(3) / 2), (2, "a", 1, 0)]
    assert collect_sorted_rows(frequency.text_tf_idf(texts_df, "id")) == list(
        map(pytest.approx, expected)
    )
    assert "Exchange" not in next(
        plan for plan in written_plans if "regexp_extract_all" in plan
    )


def test_duplicate_rows_count_as_one_document(spark):
    texts_df = make_df(
        spark,
        "id int, text string",
        [(1, "a b"), (1, "a b"), (2, "a"), (None, "a"), (None, "a")],
    )
    expected = [
        (None, "a", 2, 0),
        (1, "a", 2, 0),
        (1, "b", 2, math.log(3)),
        (2, "a", 1, 0),
    ]
    assert collect_sorted_rows(frequency.text_tf_idf(texts_df, "id")) == list(
        map(pytest.approx, expected)
    )
