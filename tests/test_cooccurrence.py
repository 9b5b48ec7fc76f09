"""Phi must equal Pearson's r of the presence vectors, regardless of how co-occurrences are counted."""

import random
from itertools import combinations

import numpy as np
import pytest

from lexiloom.operators import cooccurrence
from lexiloom.operators.cooccurrence import (
    post_correlations,
    section_correlations,
    seed_correlations,
)
from lexiloom.runtime import parts
from tests.building import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def compute_presence_correlations(documents):
    vocabulary = sorted(set().union(*documents))
    matrix = np.corrcoef(
        [[word in document for document in documents] for word in vocabulary]
    )
    return {
        (vocabulary[i], vocabulary[j]): matrix[i, j]
        for i, j in combinations(range(len(vocabulary)), 2)
    }


def collect_correlations_by_pair(result):
    return {(row.item1, row.item2): row.correlation for row in result.collect()}


@pytest.fixture(scope="module")
def sections():
    """Generate enough sections to span several blocks, with two words that never occur in the same block."""
    rng = random.Random(1)
    words_by_section = {
        section: set(rng.sample("abcdef", rng.randint(1, 4)))
        for section in range(1, 2200, 2)
    }
    words_by_section[601].add("middle")
    words_by_section[2101].add("late")
    return words_by_section


@pytest.fixture(scope="module")
def tokens(spark, sections):
    rows = [
        ("A", section, word) for section, words in sections.items() for word in words
    ]
    return make_df(spark, "book string, section bigint, word string", rows)


def test_section_correlations(tokens, sections):
    result = section_correlations(tokens, min_count=1, min_share=0.0001)
    assert collect_correlations_by_pair(result) == pytest.approx(
        compute_presence_correlations(sections.values())
    )


def test_seed_correlations(tokens, sections):
    expected = {
        pair: r
        for pair, r in compute_presence_correlations(sections.values()).items()
        if "late" in pair
    }
    actual = collect_correlations_by_pair(
        seed_correlations(tokens, ["late", "absent"], min_count=1)
    )
    assert {tuple(sorted(pair)): r for pair, r in actual.items()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("cutoff", [None, 0.3])
def test_post_correlations_with_reposts_and_long_posts(spark, cutoff):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(150)]
    posts = [
        set(rng.choices(vocabulary, [1 / rank for rank in range(1, 151)], k=6))
        for _ in range(200)
    ]
    posts += [posts[0]] * 100 + [
        set(vocabulary),
        set(vocabulary[:65]),
        set(vocabulary[22:]),
    ]
    tokens_df = make_df(
        spark,
        "id int, word string",
        [(post_id, word) for post_id, words in enumerate(posts) for word in words],
    )
    expected = {
        pair: r
        for pair, r in compute_presence_correlations(posts).items()
        if cutoff is None or round(r, 9) > cutoff
    }
    assert collect_correlations_by_pair(
        post_correlations(tokens_df, 1, cutoff)
    ) == pytest.approx(expected)


def test_partition_count_scales_with_pair_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(cooccurrence, "_POSTS_PER_LEAD", 15)
    rng = random.Random(3)
    posts = [{f"w{i}" for i in rng.sample(range(40), 10)} for _ in range(60)]
    tokens_df = make_df(
        spark,
        "id int, word string",
        [(post_id, word) for post_id, words in enumerate(posts) for word in words],
    )
    result = post_correlations(tokens_df, 1, 0.1)
    expected = {
        pair: r
        for pair, r in compute_presence_correlations(posts).items()
        if round(r, 9) > 0.1
    }
    assert collect_correlations_by_pair(result) == pytest.approx(expected)
    result.explain()
    assert f", {60 * 45 // 100}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_grouped_correlations_avoid_sort_merge_join_and_repartition_before_explode(
    spark, monkeypatch, written_plans, plan_of
):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    rng = random.Random(4)
    rows = [
        ("t", post_id, f"w{word_id}")
        for post_id in range(60)
        for word_id in rng.sample(range(40), 10)
    ]
    result = post_correlations(
        make_df(spark, "topic string, id int, word string", rows), 1, 0.1, ["topic"]
    )
    assert not any("SortMergeJoin" in plan for plan in written_plans)
    shuffle_before_explode = (
        plan_of(result)
        .partition("Generate posexplode")[2]
        .partition("Exchange")[2]
        .splitlines()[0]
    )
    assert (
        "(lot#" in shuffle_before_explode
        and f", {60 * 45 // 100}), REPARTITION_BY_NUM" in shuffle_before_explode
    )


@pytest.mark.parametrize(("cutoff", "found"), [(0.499999999, True), (0.5, False)])
def test_correlation_cutoff_is_exclusive(spark, cutoff, found):
    rows = [(0, "rare"), (0, "common"), (1, "common"), (2, "other")]
    result = post_correlations(make_df(spark, "id int, word string", rows), 1, cutoff)
    assert collect_sorted_rows(result) == [("common", "rare", 1, 0.5)] * found


@pytest.mark.parametrize("cutoff", [None, 0, 0.5])
def test_handles_null_keys_duplicate_rows_and_posts_with_only_rare_words(spark, cutoff):
    rows = [
        (None, post_id, word)
        for post_id in (None, 1)
        for word in ("a", "b", "everywhere")
    ]
    rows += [
        (None, 2, None),
        (None, 2, None),
        (None, 2, "everywhere"),
        (None, 3, "once"),
        ("t", 1, "a"),
    ]
    tokens_df = make_df(spark, "topic string, id int, word string", rows)
    assert collect_sorted_rows(post_correlations(tokens_df, 2, cutoff, ["topic"])) == [
        (None, "a", "b", 2, 1.0)
    ]
    assert (
        collect_sorted_rows(post_correlations(tokens_df.limit(0), 2, cutoff, ["topic"]))
        == []
    )
