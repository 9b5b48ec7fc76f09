"""Check full job outputs on small synthetic inputs against hand-computed values, independent of the reference SQL."""

from datetime import date
from math import log, log10, nan, sqrt
from statistics import correlation

import pytest

from lexiloom.jobs import JOBS
from lexiloom.operators.sentiment import AFINN, BING, NRC
from lexiloom.sources.tables import read_table
from tests.building import (
    write_inputs,
    at,
    book,
    make_delivery,
    post,
    collect_sorted_rows,
)

POS, NEG = "positive", "negative"

WORD_LISTS = {
    "stop_words": [("the",), ("the",), ("not",), (None,)],
    "afinn": [("good", 3), ("bad", -3), ("wild", 0), ("sick", -2)],
    "bing": [("good", POS), ("bad", NEG), ("wild", POS), ("wild", NEG), ("sick", POS)],
    "nrc": [
        ("good", POS),
        ("good", "joy"),
        ("bad", NEG),
        ("wild", "surprise"),
        ("wild", NEG),
        ("gift", "surprise"),
    ],
}

# 'a' and 'b' are custom stop words, so these hashtags are excluded from the cleaned tokens.
SMALL_INPUTS = {
    "posts": [
        *[
            post(
                1, "#a good Good tofu", "2020-01-01", screen_name="ann", retweet_count=4
            )
        ]
        * 2,
        post(
            2,
            "#a #B not bad the whey",
            "2020-01-07T23:59:59",
            screen_name="ann",
            reply_to_sid="1",
        ),
        post(3, "#a tofu wild", "2020-01-08", is_retweet=True, retweet_count=100),
        post(4, "#b", "2020-02-01", screen_name="bo", reply_to_sid="2"),
        *[post(5, "tofu tofu", "2014-01-01", screen_name="cy", reply_to_sid="1")] * 2,
        post(6, None, screen_name="dee"),
    ],
    "status_feed": [
        make_delivery(1, "2020-02-11", "1", "#a tofu the whey"),
        make_delivery(2, "2020-02-10", "1", "#a stale"),
        make_delivery(3, "2020-02-10", "2", "#b tofu"),
        (4, at("2020-02-10"), "{"),
    ],
    "book_lines": book("A", ["good good", "Chapter 1", None, "bad the good"])
    + book("B", ["good wild"])
    + book("C", [""]),
    "documents": [(1, "x y z"), (2, "x"), (3, None)],
    "car_specs": [
        {"gear": 3, "hp": 100, "disp": 10},
        {"gear": 3, "hp": nan, "disp": 20},
        {"gear": nan, "hp": 70},
        {"hp": 130},
        {"gear": 2},
    ],
}

# Inputs with enough variance for correlations to be defined.
VARIED_INPUTS = {
    "posts": [
        post(1, "#a x x x y y z", "2020-01-31T23:00"),
        post(2, "#b x y y z z z z", "2020-01-01"),
        post(3, "#b x"),
    ],
    "book_lines": book("D", ["good", "good good", "bad wild", "sick"])
    + book("E", ["jane tom"] * 2 + ["sea", "sea jane"]),
}

A = {"hashtags": ["a"]}
B = {"hashtags": ["b"]}
BOTH = {"hashtags": ["a", "b"]}
SECTION_PARAMS = {"books": ["E"], "section_lines": 1, "min_count": 2}

SINGLETON_WORDS_IN_A = ["1", "bad", "chapter", "the"]
CLEAN_BIGRAMS_IN_A = [
    ("good", "good"),
    ("good", "chapter"),
    ("chapter", "1"),
    ("1", "bad"),
]
TOKENS = [
    ("A", 1, 0, 1, "good"),
    ("A", 1, 0, 2, "good"),
    ("A", 2, 1, 1, "chapter"),
    ("A", 2, 1, 2, "1"),
]
TOKENS += [
    ("A", 4, 1, 1, "bad"),
    ("A", 4, 1, 2, "the"),
    ("A", 4, 1, 3, "good"),
    ("B", 1, 0, 1, "good"),
    ("B", 1, 0, 2, "wild"),
]
ZIPF_POINTS = [log10(rank) for rank in range(1, 6)], [
    log10(n / 7) for n in (3, 1, 1, 1, 1)
]


def make_tf_idf_row(*key, tf, idf):
    return *key, tf, idf, tf * idf


VARIED_INPUT_CASES = {
    "topic_correlation_by_month": (
        {**B, "baseline": "a"},
        [
            (date(2020, 1, 1), "b", 3, correlation([3, 2, 1], [1, 2, 4])),
            (date(2020, 2, 1), "b", 0, None),
        ],
    ),
    "trajectory_agreement": (
        {"books": ["D"], "block_lines": 1},
        [
            ("D", AFINN, BING, 4, correlation([3, 6, -3, -2], [1, 2, -1, 1])),
            ("D", AFINN, NRC, 3, correlation([3, 6, -3], [1, 2, -2])),
            ("D", BING, NRC, 3, correlation([1, 2, -1], [1, 2, -2])),
        ],
    ),
    "correlated_with": (
        SECTION_PARAMS,
        [("E", "jane", "sea", -1 / sqrt(3)), ("E", "jane", "tom", 1 / sqrt(3))],
    ),
    "top_correlates": (
        {**SECTION_PARAMS, "top": 1},
        [("E", "jane", "tom", 1 / sqrt(3), 1)],
    ),
    "correlation_clusters": (
        SECTION_PARAMS,
        [("E", "jane", "jane", 2), ("E", "tom", "jane", 2)],
    ),
}


def assert_rows_approx_equal(actual, expected):
    expected = sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )
    assert actual == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small"), **SMALL_INPUTS, **WORD_LISTS)


def test_hashtag_study_writes_expected_tables(spark, small_dir, tmp_path):
    def read_output_rows(table_name, *columns):
        return collect_sorted_rows(
            read_table(spark, tmp_path / "hashtag_study" / table_name).select(*columns)
        )

    JOBS["hashtag_study"](spark, small_dir, tmp_path, baseline="a", **B)
    assert read_output_rows("rejected_deliveries", "delivery_id", "reason") == [
        (4, "not a complete JSON object")
    ]
    assert read_output_rows("posts", "id", "delivery_id") == [("1", 1), ("2", 3)]
    assert read_output_rows("tokens", "topic", "pos", "word") == [
        ("a", 2, "tofu"),
        ("a", 4, "whey"),
        ("b", 2, "tofu"),
    ]
    expected_shares = [
        ("a", "tofu", 0.5, 0.5),
        ("a", "whey", 0.5, 0.5),
        ("b", "tofu", 1.0, 0.5),
        ("b", "whey", None, 0.5),
    ]
    assert read_output_rows("word_shares", "*") == expected_shares
