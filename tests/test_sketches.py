"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexiloom.operators import sketches
from lexiloom.operators.sketches import (
    estimate_distinct_with_rollup,
    find_heavy_hitters,
)
from lexiloom.plans.books import approx_tf_quantiles
from lexiloom.plans.books_sql import TERM_FREQUENCY_SQL
from lexiloom.plans.phrases import approx_frequent_quadrograms, approx_ngram_vocabulary
from lexiloom.plans.phrases_sql import QUADROGRAMS_SQL
from tests import brute_force
from tests.building import write_inputs
from tests.comparing import fetch_sql_rows


def near(count):
    return pytest.approx(count, rel=0.05, abs=3)


def assert_heavy_hitters(rows, counts, min_share):
    total = counts.total()
    assert {value for value, n in counts.items() if n >= max(2, total * min_share)} <= {
        row[0] for row in rows
    }
    for value, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[value] >= total * min_share / 2 >= abs(estimate - counts[value])


def test_ngram_vocabulary(spark, folder):
    words_by_book = defaultdict(list)
    occurrences = defaultdict(list)
    for title, text in fetch_sql_rows(
        "SELECT book, text FROM book_lines ORDER BY line_pos", folder
    ):
        words_by_book[title] += brute_force.words(text)
    for title, words in words_by_book.items():
        for n in (1, 2, 4):
            occurrences[title, n] = brute_force.runs(words, n)
            occurrences[None, n] += occurrences[title, n]
    expected = {
        key: (len(ngrams), near(len(set(ngrams))))
        for key, ngrams in occurrences.items()
        if ngrams
    }
    assert {
        row[:2]: row[2:] for row in approx_ngram_vocabulary(spark, folder).collect()
    } == expected


def test_sketching_many_groups_avoids_sort_based_fallback(spark, monkeypatch):
    thresholds = []
    original_materialize = sketches.materialize
    conf_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    monkeypatch.setattr(
        sketches,
        "materialize",
        lambda rows: thresholds.append(spark.conf.get(conf_key))
        or original_materialize(rows),
    )
    df = spark.range(10_000, numPartitions=1).select(
        (F.col("id") % 1000).alias("book"), F.xxhash64("id").alias("h")
    )
    actual = {
        row[0]: row[2:]
        for row in estimate_distinct_with_rollup(df, "book", "n", {1: "h"}).collect()
    }
    assert actual == {
        None: (10_000, near(10_000)),
        **dict.fromkeys(range(1000), (10, 10)),
    }
    assert int(thresholds[0]) > 1000 and spark.conf.get(conf_key, None) is None


def test_frequent_quadrograms(spark, folder):
    counts = Counter(
        " ".join(row[1:]) for row in fetch_sql_rows(QUADROGRAMS_SQL, folder)
    )
    rows = approx_frequent_quadrograms(spark, folder).collect()
    assert rows
    assert_heavy_hitters(rows, counts, 1 / 5000)


def test_heavy_hitters_when_the_sketch_overflows(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 5 == 0, id_col % 11)
        .when(id_col % 7 == 0, id_col % 97 + 20)
    )
    df = spark.range(60_000, numPartitions=7).select(
        value.otherwise(id_col + 1000).cast("string").alias("value")
    )
    counts = Counter(df.toArrow()["value"].to_pylist())
    assert_heavy_hitters(
        find_heavy_hitters(df, "value", 0.01, min_count=2).collect(), counts, 0.01
    )


def test_frequency_quantiles(spark, folder):
    frequencies = defaultdict(list)
    for title, _, n, total in fetch_sql_rows(
        f"FROM ({TERM_FREQUENCY_SQL}) ORDER BY n", folder
    ):
        frequencies[title].append(n / total)
    rows = approx_tf_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (title, p) for title in sorted(frequencies) for p in (50, 75, 90, 99)
    ]
    for title, percentile, num_words, estimate in rows:
        ranks = [
            rank
            for rank, value in enumerate(frequencies[title], 1)
            if value == estimate
        ]
        assert num_words == len(frequencies[title])
        assert (
            min(abs(rank - num_words * percentile / 100) for rank in ranks)
            <= 0.002 * num_words + 1
        )


@pytest.mark.parametrize(
    "job", [approx_ngram_vocabulary, approx_frequent_quadrograms, approx_tf_quantiles]
)
def test_input_without_tokens_returns_no_rows(spark, tmp_path, job):
    assert (
        job(
            spark,
            write_inputs(
                tmp_path, book_lines=[("A", 1, "...")], posts=[], stop_words=[]
            ),
        ).collect()
        == []
    )
