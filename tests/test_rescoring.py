"""Tests for updating stored scores when the lexicon version changes. The posts and lexicons are synthetic."""

import pytest

from lexiloom.plans import post_sentiment
from lexiloom.plans.post_sentiment import rescore_posts
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.tables import KeyedTable, Table, read_table
from tests.building import write_inputs, post, collect_sorted_rows


@pytest.fixture
def inputs(tmp_path):
    posts = map(
        post, [1, 1, 2, 3, 4], ["good good bad", "good good bad", "fine", "tasty", None]
    )
    new_lexicon_lines = [
        ("afinn", 1, "Good, 1"),
        ("afinn", 2, "fine,2"),
        ("afinn", 3, "bad,9"),
        ("bing", 1, "x"),
    ]
    return write_inputs(
        tmp_path,
        posts=posts,
        afinn=[("good", 3), ("bad", -3), ("fine", 2)],
        lexicon_files=new_lexicon_lines,
    )


def test_rescoring_rewrites_only_affected_posts_and_is_idempotent(
    spark, inputs, tmp_path, monkeypatch
):
    expected = [("1", 3, 2, 2), ("2", 2, 2, 0), ("3", 0, 0, 0), ("4", 0, 0, 0)]
    assert collect_sorted_rows(rescore_posts(spark, inputs, tmp_path)) == expected
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "rejected_edition_lines").select("line")
    ) == [("bad,9",)]
    scores_table = Table(Location(spark, f"{tmp_path}/post_scores"))
    last_write_uri = scores_table.last_write().uri
    assert collect_sorted_rows(spark.read.parquet(last_write_uri).select("id")) == [
        ("1",)
    ]
    monkeypatch.delattr(post_sentiment, "read_posts")
    assert (
        collect_sorted_rows(rescore_posts(spark, inputs, tmp_path)) == expected
        and scores_table.last_write().uri == last_write_uri
    )


def test_interrupted_rescoring_completes_before_next_lexicon_version(
    spark, inputs, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "upsert")
        rescore_posts(spark, inputs, tmp_path)
    write_inputs(tmp_path, lexicon_files=[("afinn", 4, "tasty,4")])
    result = rescore_posts(spark, inputs, tmp_path)
    assert collect_sorted_rows(result) == [
        ("1", 2, 2, 0),
        ("2", 2, 2, 0),
        ("3", 0, 4, 1),
        ("4", 0, 0, 0),
    ]
