import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score
from lexiloom.operators.frequency import frequency_histogram
from lexiloom.operators.statistics import correlation_test
from lexiloom.plans.topics import topic_correlation
from lexiloom.plans.topics_sql import TOPIC_DIVERGENCE_SQL
from tests import brute_force
from tests.building import write_inputs, make_df, post, collect_sorted_rows
from tests.comparing import fetch_sql_rows


def test_topic_correlation_matches_reference_formulas(spark, folder):
    divergence_rows = fetch_sql_rows(TOPIC_DIVERGENCE_SQL, folder)
    results = collect_sorted_rows(topic_correlation(spark, folder))
    assert [row[0] for row in results] == ["protein", "vegetarian"]
    for topic, n, r, t, dof, p_value, ci_low, ci_high in results:
        x, y = zip(*(row[2:4] for row in divergence_rows if row[0] == topic))
        margin = 1.959963984540054 / math.sqrt(n - 3)
        assert (n, dof) == (len(x), len(x) - 2)
        assert r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-12)
        assert t == pytest.approx(r * math.sqrt(dof / (1 - r * r)))
        assert p_value == pytest.approx(
            brute_force.two_sided_p_value(t, dof), rel=1e-4, abs=1e-300
        )
        assert (ci_low, ci_high) == pytest.approx(
            [math.tanh(math.atanh(r) + sign * margin) for sign in (-1, 1)]
        )


def test_topics_without_posts_still_get_a_row(spark, tmp_path):
    data_dir = write_inputs(tmp_path, posts=[post(1, "no hashtag")], stop_words=[])
    assert collect_sorted_rows(topic_correlation(spark, data_dir)) == [
        (name, 0, *[None] * 6) for name in ("protein", "vegetarian")
    ]


def test_correlation_test_edge_cases(spark):
    groups = {
        "constant": [(0.1, value) for value in range(50)],
        "falling": [(value / 7, -value / 3) for value in range(50)],
        "three": [(1, 1), (2, 3), (3, 2), (4, None)],
        "two": [(1, 1), (2, 3)],
        "vanishing": [(value, value + value % 2) for value in range(2000)],
    }
    df = make_df(
        spark,
        "name string, x double, y double",
        [(name, *xy) for name in groups for xy in groups[name]],
    )
    constant, decreasing, three_points, two_points, p_underflow = collect_sorted_rows(
        correlation_test(df.repartition(7), "x", "y", ["name"])
    )
    assert constant[1:] == (50, *[None] * 6)
    assert decreasing[1:] == (50, -1, None, 48, 0, -1, -1)
    assert three_points[1:] == pytest.approx(
        (3, 0.5, 1 / math.sqrt(3), 1, 2 / 3, None, None)
    )
    assert two_points[1:] == (2, *[None] * 6)
    assert p_underflow[5] == 0


def test_round_score_matches_decimal_rounding(spark):
    values = [0.1 + 0.05, 0.15, -1 / 1024, 1 / 1024, 1 / 3, 0.0, 4e-10, None]
    df = make_df(spark, "x double", [(value,) for value in values])
    assert collect_sorted_rows(df.select(round_score("x"))) == collect_sorted_rows(
        df.select(F.round("x", 9))
    )


def test_histogram_bin_edges_are_exact(spark):
    counts = [3, 10, 153, 300, 301]
    df = make_df(
        spark,
        "book string, n bigint",
        [("A", n) for n in [*counts, 300_000 - sum(counts)]],
    )
    histogram_df = frequency_histogram(df, "book", upper=0.001, bins=30)
    assert collect_sorted_rows(histogram_df.select("bin", "words")) == [
        (1, 1),
        (2, 1),
        (16, 1),
        (30, 1),
    ]
