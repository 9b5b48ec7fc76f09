"""Tests for the index of posts by hashtag and date. All posts and deliveries are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from lexiloom.plans.search import compound_post_search, indexed_post_search
from lexiloom.plans.topics import search_posts
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.inputs import read_input
from lexiloom.sources.post_index import PostIndex
from lexiloom.sources.tables import read_table
from lexiloom.streaming.index import stream_post_index
from tests.building import (
    write_inputs,
    at,
    make_delivery,
    make_df,
    post,
    collect_sorted_rows,
)

VERSIONS_SCHEMA = (
    "id string, created timestamp, text string, pulled_at timestamp, delivery_id bigint"
)


@pytest.fixture(scope="module")
def sample_index(spark, data_dir, tmp_path_factory):
    index = PostIndex(Location(spark, str(tmp_path_factory.mktemp("index"))))
    index.build(read_input(spark, data_dir, "posts"))
    return index


def count_scanned_partitions(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        scans.apply(i).selectedPartitions().partitionCount()
        for i in range(scans.size())
    ]


def test_index_only_search_matches_full_scan(spark, data_dir, sample_index):
    filters = {
        "hashtags": ["#Protein", "vegetarian", "unheard"],
        "since": "2016-03-01",
        "until": "2020-01-01",
    }
    indexed_df = indexed_post_search(
        spark, "nowhere", stored_index=sample_index.location.uri, limit=300, **filters
    )
    scanned_df = search_posts(spark, data_dir, limit=300, **filters).select(
        "topic", "id", "created", "rank"
    )
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(scanned_df) != []


def test_search_prunes_partitions_by_hashtag_and_year(sample_index):
    assert count_scanned_partitions(
        sample_index.entries(["protein"], "2018-06-01", "2020-01-01")
    ) == [2]
    assert count_scanned_partitions(sample_index.entries())[0] > 50


def test_incremental_upsert_is_idempotent_and_does_not_need_archive(spark, tmp_path):
    archive = [
        post(1, "#old #both", "2016-01-01"),
        post(2, "#stays"),
        post(3, "#tied"),
        post(4, "#gone"),
    ]
    indexed_post_search(
        spark,
        write_inputs(tmp_path / "first", posts=archive, status_feed=[]),
        tmp_path,
        buckets=2,
    )
    feed = [
        make_delivery(1, "2020-02-11", "1", "#both #new"),
        make_delivery(2, "2020-02-09", "2", "#stale"),
        make_delivery(3, "2020-02-10", "3", "#loses"),
        make_delivery(4, "2020-02-10", "3", "#tied #new"),
        make_delivery(5, "2020-02-11", "4", None),
        (6, at("2020-02-11"), "{"),
    ]
    feed_dir = write_inputs(tmp_path / "second", status_feed=feed)
    index = PostIndex(Location(spark, f"{tmp_path}/post_index"))
    result = indexed_post_search(spark, feed_dir, tmp_path).drop("created")
    assert collect_sorted_rows(result) == [
        ("both", "1", 1),
        ("new", "1", 1),
        ("new", "3", 2),
        ("stays", "2", 1),
        ("tied", "3", 1),
    ]
    assert max(count_scanned_partitions(index.entries(["new"], "2020-01-01"))) == 1
    last_write_uri = index.last_write().uri
    assert collect_sorted_rows(
        indexed_post_search(spark, feed_dir, tmp_path).drop("created")
    ) == collect_sorted_rows(result)
    assert index.last_write().uri == last_write_uri


def test_incremental_updates_with_compaction_match_full_replay(spark, tmp_path):
    rng = random.Random(0)
    index = PostIndex(Location(spark, str(tmp_path)), max_changes=2)

    def make_version(delivery_id):
        created = at(rng.choice(["2018-12-31T23:30", "2019-01-01"]))
        text = " ".join(rng.sample(["#a", "#b", "#c", "#d"], 2))
        return (
            str(rng.randrange(25)),
            created,
            text,
            at(f"2020-01-0{rng.randint(1, 9)}"),
            delivery_id,
        )

    versions = [make_version(delivery_id) for delivery_id in range(120)]
    index.build(make_df(spark, VERSIONS_SCHEMA, []), buckets=2)
    for start in range(0, 120, 30):
        index.apply(make_df(spark, VERSIONS_SCHEMA, versions[start : start + 30]))
    latest_by_id = {row[0]: row for row in sorted(versions, key=lambda row: row[3:])}
    expected = [
        (tag[1:], post_id, row[1].timestamp())
        for post_id, row in latest_by_id.items()
        for tag in row[2].split()
    ]
    assert collect_sorted_rows(
        index.entries().selectExpr("hashtag", "id", "unix_seconds(created)")
    ) == sorted(expected)


def test_compound_searches_match_set_logic(spark, tmp_path):
    tags_by_id = {
        "".join(tags): set(tags)
        for size in range(5)
        for tags in combinations("abcd", size)
    }
    archive = [
        post(post_id, " ".join(f"#{tag} #{tag.upper()}" for tag in post_id))
        for post_id in tags_by_id
    ]
    indexed_post_search(
        spark,
        write_inputs(tmp_path / "in", posts=archive * 2, status_feed=[]),
        tmp_path,
        limit=1,
    )

    def search(all_of, any_of, none_of, limit=None):
        terms = {
            "all_of": [*all_of],
            "any_of": [f"#{tag.upper()}" for tag in any_of],
            "none_of": [*none_of],
        }
        result = compound_post_search(
            spark, "nowhere", stored_index=tmp_path / "post_index", limit=limit, **terms
        )
        return collect_sorted_rows(result.drop("created"))

    for terms in [
        ("ab", "", ""),
        ("", "ab", "c"),
        ("a", "bc", "d"),
        ("aa", "ab", "x"),
        ("a", "", "a"),
        ("x", "a", ""),
    ]:
        all_of, any_of, none_of = map(set, terms)
        matching_ids = [
            post_id
            for post_id, tags in tags_by_id.items()
            if all_of <= tags and (tags & any_of or not any_of) and not tags & none_of
        ]
        expected = [
            (post_id, sorted(tags_by_id[post_id] & (all_of | any_of)), rank)
            for rank, post_id in enumerate(sorted(matching_ids), 1)
        ]
        assert search(*terms, limit=100) == expected
    assert search("", "ab", "c", limit=2) == search("", "ab", "c")[:2]


def test_compound_search_prunes_partitions_and_rejects_exclusion_only_query(
    sample_index,
):
    assert count_scanned_partitions(
        sample_index.matching(
            ["protein"], [], ["vegetarian"], "2019-01-01", "2020-01-01"
        )
    ) <= [2]
    with pytest.raises(ValueError, match="needs a hashtag"):
        sample_index.matching(none_of=["protein"])


def test_stream_recovers_from_crash_after_batch_is_indexed(
    spark, tmp_path, monkeypatch
):
    feed = [
        make_delivery(1, "2020-02-12", "1", "#fresh"),
        make_delivery(2, "2020-02-12", "2", "#a"),
        (3, at("2020-02-12"), "{"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", posts=[post(1, "#old"), post(9, "#kept")], status_feed=feed
    )
    original_apply = PostIndex.apply

    def apply_and_crash(index, deliveries):
        original_apply(index, deliveries)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(PostIndex, "apply", apply_and_crash)
        stream_post_index(spark, data_dir, tmp_path, buckets=2)
    next_batch = [
        make_delivery(4, "2020-02-11", "1", "#stale"),
        make_delivery(5, "2020-02-13", "2", ""),
    ]
    write_inputs(tmp_path / "in", status_feed=next_batch)
    assert collect_sorted_rows(
        stream_post_index(spark, data_dir, tmp_path).drop("created")
    ) == [("fresh", "1"), ("kept", "9")]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "rejected_deliveries").select("delivery_id")
    ) == [(3,)]
