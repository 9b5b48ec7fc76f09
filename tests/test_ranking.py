import random

import pytest
from pyspark.sql import functions as F

from lexiloom.operators.ranking import (
    get_latest_records,
    with_row_number,
    get_top_k,
    get_top_k_with_ties,
    with_axis_order,
)
from tests.building import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "team string, player int, score int"


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(5)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), player, rng.randrange(9))
        for player in range(1500)
    ]


def compute_expected_ranks(scores, group_by_team):
    sorted_rows = sorted(scores, key=lambda row: (-row[2], row[1]))
    groups = (
        [
            [row for row in sorted_rows if row[0] == team]
            for team in ("hot", "a", "b", None)
        ]
        if group_by_team
        else [sorted_rows]
    )
    return {
        player: rank for group in groups for rank, (_, player, _) in enumerate(group, 1)
    }


@pytest.mark.parametrize("per", [["team"], []])
def test_row_numbers_are_consecutive_across_partitions(spark, scores, per):
    numbered_df = with_row_number(
        make_df(spark, SCHEMA, scores), "number", [F.desc("score"), "player"], per
    )
    assert dict(
        numbered_df.select("player", "number").collect()
    ) == compute_expected_ranks(scores, per)


@pytest.mark.parametrize(("k", "per"), [(3, ["team"]), (200, ["team"]), (7, [])])
def test_get_top_k(spark, scores, k, per):
    top_df = get_top_k(
        make_df(spark, SCHEMA, scores), k, [F.desc("score"), "player"], per
    )
    expected = {
        player: rank
        for player, rank in compute_expected_ranks(scores, per).items()
        if rank <= k
    }
    assert dict(top_df.select("player", "rank").collect()) == expected


@pytest.mark.parametrize("small_groups", [False, True])
@pytest.mark.parametrize("k", [1, 30, 200])
def test_get_top_k_with_ties_keeps_all_ties_at_cutoff(spark, scores, k, small_groups):
    df = make_df(spark, SCHEMA, [*scores, ("unscored", -1, None)]).repartition(5)
    expected = {
        player
        for team, player, score in scores
        if sum(other[0] == team and other[2] > score for other in scores) < k
    }
    top_df = get_top_k_with_ties(df, k, F.col("score"), ["team"], small_groups)
    assert sorted(row.player for row in top_df.collect()) == sorted(expected)


def test_with_axis_order_assigns_one_level_per_label(spark):
    df = make_df(spark, SCHEMA, [("b", 1, 1), ("b", 2, 5), ("a", 3, 3), ("c", 4, 2)])
    levels_df = with_axis_order(df, "team", F.avg("score")).select("team", "level")
    assert collect_sorted_rows(levels_df) == [("a", 2), ("b", 3), ("b", 3), ("c", 1)]


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    df = make_df(
        spark, SCHEMA, [("a", 1, 7), ("a", 2, None), ("a", None, 9), (None, 1, 3)]
    )
    assert collect_sorted_rows(get_latest_records(df, ["team"], ["player"])) == [
        (None, 1, 3),
        ("a", 2, None),
    ]
