"""Streams end with the same tables however their input is cut into batches and wherever they are stopped."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lexiloom.plans import topics
from lexiloom.plans.studies import community_study
from lexiloom.sources.tables import KeyedTable, read_table
from lexiloom.streaming.posts import (
    stream_post_upserts,
    stream_sentiment_windows,
    stream_tidy_posts,
    stream_topic_word_shares,
)
from tests.building import collect_sorted_rows
from tests.comparing import SQL_BY_JOB, assert_matches_sql, run_sql

INPUT_TABLE_BY_JOB = {
    stream_tidy_posts: "posts",
    stream_topic_word_shares: "posts",
    stream_sentiment_windows: "posts",
    stream_post_upserts: "status_feed",
}


def simulate_arrivals(odd_dir, name, inbox):
    """Yield with an empty inbox, then after each half of the table has arrived in a random order."""
    for word_list in ("stop_words.parquet", "bing.parquet"):
        shutil.copytree(Path(odd_dir) / word_list, inbox / word_list)
    (inbox / f"{name}.parquet").mkdir()
    yield
    rows = pq.read_table(Path(odd_dir) / f"{name}.parquet")
    for number, half in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(rows)), 2)
    ):
        pq.write_table(rows.take(half), inbox / "in transit")
        (inbox / "in transit").rename(inbox / f"{name}.parquet" / f"{number}.parquet")
        yield


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
def test_late_and_repeated_rows_across_restarts(spark, odd_dir, tmp_path, job):
    for _ in simulate_arrivals(odd_dir, INPUT_TABLE_BY_JOB[job], tmp_path / "in"):
        result = job(spark, tmp_path / "in", tmp_path / "out").toArrow()
    assert_matches_sql(result, SQL_BY_JOB[job.__name__], odd_dir)


@pytest.mark.parametrize("job", [stream_topic_word_shares, stream_post_upserts])
def test_a_batch_that_was_stored_but_not_acknowledged_is_not_doubled(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    upsert = KeyedTable.upsert

    def upsert_and_stop(table, rows):
        upsert(table, rows)
        raise InterruptedError

    steps = simulate_arrivals(odd_dir, INPUT_TABLE_BY_JOB[job], tmp_path / "in")
    next(steps)
    for _ in steps:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_and_stop)
            job(spark, tmp_path / "in", tmp_path / "out")
        result = job(spark, tmp_path / "in", tmp_path / "out").toArrow()
    assert_matches_sql(result, SQL_BY_JOB[job.__name__], odd_dir)
    if job is stream_post_upserts:
        unusable = len(run_sql("FROM status_feed", odd_dir)) - len(
            run_sql(SQL_BY_JOB["flatten_posts"], odd_dir)
        )
        assert (
            read_table(spark, tmp_path / "out" / "rejected_deliveries").count()
            == unusable
        )


@pytest.mark.parametrize(
    ("store", "table"),
    [(stream_tidy_posts, "arrived_words"), (topics.tidy_posts, "tidy_posts")],
)
def test_the_analyses_run_from_stored_words_alone(
    spark, odd_dir, tmp_path, store, table
):
    store(spark, odd_dir, tmp_path)
    report = community_study(
        spark, tmp_path / "no inputs", tmp_path, stored_words=str(tmp_path / table)
    )
    assert_matches_sql(report.toArrow(), SQL_BY_JOB["community_study"], odd_dir)
    same_as = {
        "word_shares": "topic_word_proportions",
        "divergence": "topic_divergence",
        "topic_dtm": "topic_dtm",
    }
    for name, job in {**same_as, "cloud_weights": "topic_word_cloud"}.items():
        assert_matches_sql(
            read_table(spark, tmp_path / "community_study" / name).toArrow(),
            SQL_BY_JOB[job],
            odd_dir,
        )
    tests = collect_sorted_rows(
        read_table(spark, tmp_path / "community_study" / "correlation_tests")
    )
    assert tests == [
        pytest.approx(row)
        for row in collect_sorted_rows(topics.topic_correlation(spark, odd_dir))
    ]


def test_state_is_on_disk_and_a_restart_with_another_scope_is_refused(
    spark, odd_dir, tmp_path
):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    rows = stream_tidy_posts(spark, odd_dir, tmp_path, hashtags=["protein"]).count()
    assert (
        "RocksDB"
        in (tmp_path / "arrived_words" / "_checkpoint" / "offsets" / "0").read_text()
    )
    with pytest.raises(ValueError, match="was started with .*protein.*vegetarian"):
        stream_tidy_posts(spark, odd_dir, tmp_path, hashtags=["vegetarian"])
    assert (
        stream_tidy_posts(
            spark, odd_dir, tmp_path, hashtags=["#Protein"], until=None
        ).count()
        == rows
    )


def test_a_stream_with_an_interval_keeps_running(spark, odd_dir, tmp_path):
    steps = simulate_arrivals(odd_dir, "posts", tmp_path / "in")
    next(steps)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_sentiment_windows,
            spark,
            tmp_path / "in",
            tmp_path / "out",
            every="1 second",
        )
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for _ in steps:
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(
        job.result().toArrow(), SQL_BY_JOB["stream_sentiment_windows"], odd_dir
    )
