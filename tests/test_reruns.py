"""Jobs that write tables must be safe to interrupt and rerun. The posts and statuses here are synthetic."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from lexiloom.plans.book_sentiment import negated_words
from lexiloom.plans.keywords import refresh_tf_idf
from lexiloom.plans.loading import (
    export_topic_posts,
    flatten_posts,
    load_lexicons,
    scan_lines,
    upsert_post_archive,
)
from lexiloom.plans.post_sentiment import post_sentiment_scores
from lexiloom.plans.studies import corpus_study, hashtag_study
from lexiloom.plans.topics import tidy_posts
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.inputs import SCHEMAS, validate_inputs
from lexiloom.sources.tables import read_table
from tests.building import (
    write_inputs,
    make_arrow_table,
    at,
    book,
    make_delivery,
    post,
    collect_sorted_rows,
)
from tests.comparing import SQL_BY_JOB, assert_matches_sql, fetch_sql_rows


@contextmanager
def stopped_before_finishing(table):
    """Interrupt the job after it writes the data files of ``table`` but before it commits them."""
    original_publish = Location.publish_text

    def publish_or_interrupt(location, text):
        if f"/{table}/" in location.uri:
            raise InterruptedError
        original_publish(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", publish_or_interrupt)
        yield


def list_committed_writes(directory):
    return sorted(
        manifest.parent.parent.name for manifest in directory.rglob("_manifest.json")
    )


@pytest.mark.parametrize(
    ("study", "stop_at", "tables"),
    [
        (
            corpus_study,
            "word_tf_idf",
            "bigram_counts report tokens trajectories word_tf_idf",
        ),
        (
            hashtag_study,
            "tokens",
            "posts rejected_deliveries report tokens word_shares",
        ),
    ],
)
def test_study_resumes_and_writes_each_table_once(
    spark, odd_dir, tmp_path, study, stop_at, tables
):
    with stopped_before_finishing(stop_at):
        study(spark, odd_dir, tmp_path)
    assert len(list_committed_writes(tmp_path)) == 2
    assert_matches_sql(
        study(spark, odd_dir, tmp_path).toArrow(), SQL_BY_JOB[study.__name__], odd_dir
    )
    assert list_committed_writes(tmp_path) == tables.split()


@pytest.mark.parametrize("job", [tidy_posts, export_topic_posts, load_lexicons])
def test_rerun_does_not_duplicate_rows(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)
    assert_matches_sql(
        job(spark, odd_dir, tmp_path).toArrow(), SQL_BY_JOB[job.__name__], odd_dir
    )


def test_every_delivery_is_stored_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    flatten_posts(spark, odd_dir, tmp_path)
    stored_df = flatten_posts(spark, odd_dir, tmp_path).select("delivery_id")
    quarantined_df = read_table(spark, tmp_path / "flat_posts_rejected").select(
        "delivery_id"
    )
    assert collect_sorted_rows(stored_df.union(quarantined_df)) == fetch_sql_rows(
        "SELECT delivery_id FROM status_feed ORDER BY 1", odd_dir
    )


def test_repaired_delivery_is_removed_from_quarantine(spark, tmp_path):
    flatten_posts(
        spark,
        write_inputs(tmp_path / "broken", status_feed=[(1, at("2020-02-10"), "{")]),
        tmp_path,
    )
    repaired_dir = write_inputs(
        tmp_path / "repaired",
        status_feed=[make_delivery(1, "2020-02-10", "1", "whole")],
    )
    assert flatten_posts(spark, repaired_dir, tmp_path).count() == 1
    assert read_table(spark, tmp_path / "flat_posts_rejected").isEmpty()


def test_external_readers_see_only_latest_export(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, posts=[post(1, "#protein"), post(2, "#vegetarian #protein")]
    )
    export_topic_posts(spark, data_dir, tmp_path)
    export_topic_posts(spark, data_dir, tmp_path, hashtags=["vegetarian"])
    assert pq.read_table(tmp_path / "export" / "parquet")["id"].to_pylist() == ["2"]
    for file_format in ("parquet", "csv", "json"):
        exported_df = spark.read.load(
            str(tmp_path / "export" / file_format), file_format, header=True
        )
        assert collect_sorted_rows(exported_df.select("topic", "id")) == [
            ("vegetarian", "2")
        ]


def test_nested_file_overwritten_with_same_size_is_reloaded(spark, tmp_path):
    file_path = tmp_path / "book_files.parquet" / "day=1" / "a.parquet"
    file_path.parent.mkdir(parents=True)
    for text in ("good day", "evil day"):
        pq.write_table(
            make_arrow_table(SCHEMAS["book_files"], [(1, "A", at("2020-01-01"), text)]),
            file_path,
        )
        assert scan_lines(spark, tmp_path, tmp_path / "out").first().text == text


def test_archive_upsert_is_atomic_and_idempotent(spark, tmp_path):
    feed = [
        make_delivery(1, "2020-02-10", "1", "tie"),
        make_delivery(2, "2020-02-09", "2", "stale"),
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        posts=[post(1, "old"), post(2, "old"), post(2, "old")],
        status_feed=feed,
    )
    output_dir = tmp_path / "out"

    def read_archive():
        return collect_sorted_rows(
            read_table(spark, output_dir / "posts").select("id", "text", "action")
        )

    upsert_post_archive(spark, data_dir, output_dir)
    merged_rows = [("1", "tie", "updated"), ("2", "old", "kept")]
    write_inputs(
        tmp_path / "in", status_feed=[make_delivery(3, "2020-02-11", "3", "new")]
    )
    with stopped_before_finishing("posts"):
        upsert_post_archive(spark, data_dir, output_dir)
    assert read_archive() == merged_rows

    upsert_post_archive(spark, data_dir, output_dir)
    committed_writes = list_committed_writes(output_dir / "posts")
    upsert_post_archive(spark, data_dir, output_dir)
    assert read_archive() == [*merged_rows, ("3", "new", "inserted")]
    assert list_committed_writes(output_dir / "posts") == committed_writes


def test_lines_are_reloaded_only_when_new_files_arrive(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        book_files=[(1, "A", at("2020-01-01"), "a\nb"), (2, None, at("2020-01-01"))],
    )
    for _ in range(2):
        scan_lines(spark, data_dir, tmp_path / "out")
    assert list_committed_writes(tmp_path / "out") == ["book_lines", "rejected_files"]
    write_inputs(tmp_path / "in", book_files=[(0, "A", at("2020-01-02"), "c")])
    assert collect_sorted_rows(scan_lines(spark, data_dir, tmp_path / "out")) == [
        ("A", 1, 0, "c")
    ]


def test_analysis_jobs_read_ingestion_output(spark, tmp_path):
    raw_dir = write_inputs(
        tmp_path / "raw",
        posts=[post(1, "bad")],
        status_feed=[make_delivery(1, "2020-02-11", "1", "good good")],
        book_files=[(1, "A", at("2020-01-01"), "not\r\ngood")],
        lexicon_files=[("afinn", 1, "good,3"), ("afinn", 2, "bad,-3")],
    )
    output_dir = tmp_path / "store"
    for ingestion_job in (upsert_post_archive, scan_lines, load_lexicons):
        ingestion_job(spark, raw_dir, output_dir)
    validate_inputs(spark, output_dir, "posts", "book_lines", "afinn", "bing")
    assert collect_sorted_rows(
        post_sentiment_scores(spark, output_dir).select("id", "score")
    ) == [("1", 6)]
    assert collect_sorted_rows(negated_words(spark, output_dir)) == [
        ("not", "good", 3, 1)
    ]


def test_refresh_tf_idf_processes_only_newer_editions(spark, tmp_path):
    output_dir = tmp_path / "out"
    lines = book("kept", ["one two"]) + book("revised", ["draft"])
    first_dir = write_inputs(
        tmp_path / "first",
        book_lines=lines,
        book_files=[(5, "revised", at("2020-01-05"), "final")],
    )
    with stopped_before_finishing("editions"):
        refresh_tf_idf(spark, first_dir, output_dir)
    refresh_tf_idf(spark, first_dir, output_dir)

    # The second input directory has no book_lines, so counts for the unchanged book cannot be recomputed.
    files = [
        (6, "revised", at("2020-01-01"), "outdated"),
        (7, "added", at("2020-01-06"), "two two"),
    ]
    second_dir = write_inputs(tmp_path / "second", book_files=files)
    expected = [
        ("added", "two", 2),
        ("kept", "one", 1),
        ("kept", "two", 1),
        ("revised", "final", 1),
    ]
    assert (
        collect_sorted_rows(
            refresh_tf_idf(spark, second_dir, output_dir).select("book", "word", "n")
        )
        == expected
    )
    committed_writes = list_committed_writes(output_dir)
    refresh_tf_idf(spark, second_dir, output_dir)
    assert list_committed_writes(output_dir) == committed_writes
