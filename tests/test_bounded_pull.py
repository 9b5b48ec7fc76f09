"""Tests for the bounded-state streaming job. All posts are synthetic."""

import os
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lexiloom.plans.topics import topic_word_cloud
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.tables import AppendOnlyTable, read_table
from lexiloom.streaming import bounded
from lexiloom.streaming.bounded import stream_bounded_pull
from tests.building import write_inputs, at, post, collect_sorted_rows
from tests.comparing import SQL_BY_JOB, assert_matches_sql, fetch_sql_rows


def pulled(post_id, text, day, **age):
    """Build a post pulled on `day` (1 = 2020-01-01), with its age at pull time given as timedelta arguments."""
    pulled_at = at("2020-01-01") + timedelta(days=day - 1)
    return post(post_id, text, pulled_at=pulled_at) | {
        "created": pulled_at - timedelta(**age)
    }


def write_post_files(input_dir: Path, *batches):
    """Write one file per batch of posts, with increasing modification times so the stream reads them in order."""
    write_inputs(input_dir, stop_words=[("the", "x")])
    for rows in batches:
        existing_files = set((input_dir / "posts.parquet").glob("*"))
        write_inputs(input_dir, posts=rows)
        (new_file,) = set((input_dir / "posts.parquet").glob("*")) - existing_files
        os.utime(new_file, (1.6e9 + len(existing_files),) * 2)
    return str(input_dir)


def test_state_stays_bounded_as_tables_grow(spark, tmp_path, monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    queries, original_run = [], bounded.run
    monkeypatch.setattr(
        bounded, "run", lambda *args: queries.append(original_run(*args))
    )
    batches = [
        [
            pulled(f"{batch_id}-{n}", "#protein shake", 1 + 10 * batch_id, hours=1)
            for n in range(20)
        ]
        for batch_id in range(8)
    ]
    input_dir = write_post_files(tmp_path / "in", *batches)
    assert (
        len(
            stream_bounded_pull(spark, input_dir, tmp_path, files_per_batch=1).collect()
        )
        == 8
    )
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal
        for progress in queries[0].recentProgress
    ]
    assert state_row_counts[:8] == [20, 40, 60, 60, 60, 60, 60, 60]
    assert read_table(spark, tmp_path / "on_time_posts").count() == 160


def test_lateness_threshold_is_exact_and_duplicates_count_once_across_restart(
    spark, tmp_path
):
    boundary_post, late_post = pulled(1, "the tofu #protein", 20, hours=48), pulled(
        2, "#protein", 20, hours=48, microseconds=1
    )
    multi_topic_post = pulled(3, "#Protein #vegetarian tofu tofu", 20, seconds=0)
    future_post = pulled(4, "#vegetarian", 21, days=-9000)
    input_dir = write_post_files(
        tmp_path / "in",
        [
            multi_topic_post,
            late_post,
            late_post,
            pulled(5, None, 20),
            pulled(6, "#other", 20, days=9),
        ],
    )
    stream_bounded_pull(spark, input_dir, tmp_path, delay_hours=48)
    write_post_files(
        tmp_path / "in",
        [boundary_post, multi_topic_post, late_post, future_post],
        [future_post, multi_topic_post | {"pulled_at": at("2020-01-21")}],
    )
    assert collect_sorted_rows(
        stream_bounded_pull(
            spark, input_dir, tmp_path, delay_hours=48, files_per_batch=1
        )
    ) == [
        ("protein", date(2020, 1, 20), 2, 6, 3, 3),
        ("vegetarian", date(2020, 1, 20), 1, 4, 3, 0),
        ("vegetarian", date(2020, 1, 21), 1, 1, 1, 0),
    ]
    assert (
        collect_sorted_rows(
            read_table(spark, tmp_path / "late_posts").select("id", "text")
        )
        == [("2", "#protein")] * 3
    )
    word_cloud_df = topic_word_cloud(
        spark, "nowhere", stored_words=str(tmp_path / "on_time_words")
    )
    assert ("protein", "tofu", 3) in collect_sorted_rows(
        word_cloud_df.select("topic", "word", "n")
    )
    with pytest.raises(ValueError, match="another output folder"):
        stream_bounded_pull(spark, input_dir, tmp_path, delay_hours=24)


def test_exactly_once_with_out_of_order_files_and_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    posts = [
        pulled(post_id, f"#protein w{post_id % 7}", rng.randint(1, 60), hours=3)
        for post_id in range(60)
    ]
    input_dir = write_post_files(
        tmp_path / "in", *(rng.choices(posts, k=50) for _ in range(3))
    )
    original_append = AppendOnlyTable.append

    def failing_append(table, df, batch_id, **kwargs):
        if batch_id == 1 and table.location.uri.endswith("on_time_posts"):
            raise OSError("made-up outage")
        original_append(table, df, batch_id, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(AppendOnlyTable, "append", failing_append)
        stream_bounded_pull(spark, input_dir, tmp_path, files_per_batch=1)
    report_df = stream_bounded_pull(spark, input_dir, tmp_path, files_per_batch=1)
    assert_matches_sql(
        report_df.toArrow(), SQL_BY_JOB["stream_bounded_pull"], input_dir
    )
    words_df = read_table(spark, tmp_path / "on_time_words").select(
        "topic", "id", "pos", "word"
    )
    assert collect_sorted_rows(words_df) == sorted(
        fetch_sql_rows(
            f"SELECT topic, id, pos, word FROM ({SQL_BY_JOB['tidy_posts']})", input_dir
        )
    )


def test_append_only_table_is_idempotent_per_batch_and_compacts_directories(
    spark, tmp_path
):
    table = AppendOnlyTable(Location(spark, str(tmp_path)), merge_every=2)
    for batch_id in (0, 1, 1, 3, 0, 4, 5):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
            made_from=str(batch_id),
        )
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert len(table.read().inputFiles()) == 2 and table.made_from() == "5"
