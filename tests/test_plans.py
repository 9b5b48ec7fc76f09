"""Tests for physical plan properties that matter at scale but are not visible in results on small inputs."""

import pytest
from pyspark.sql import functions as F

from lexiloom.jobs import JOBS
from lexiloom.operators.frequency import with_totals


def get_executed_plan(df, capsys):
    """Run the query and return its final adaptive query execution (AQE) plan, excluding subqueries."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("topic_word_proportions", "posts", 1),
        ("topic_word_cloud", "posts", 1),
        ("topic_lexicon_comparison", "posts", 1),
        ("tf_histogram", "book_lines", 1),
        ("book_vocabulary_correlation", "book_lines", 1),
        ("quadrograms", "book_lines", 1),
        ("lexicon_comparison", "book_lines", 2),
    ],
)
def test_text_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, odd_dir, configure, capsys, name, table, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS[name](spark, odd_dir), capsys)
    file_scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert len(file_scans) == scans
    assert sum("text:string" in line for line in file_scans) == 1
    assert not any(
        operator in plan
        for operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    "name",
    ["topic_word_proportions", "topic_word_cloud", "term_frequency", "tokenize_ngrams"],
)
def test_branches_share_one_tokenization(spark, odd_dir, capsys, name):
    assert (
        get_executed_plan(JOBS[name](spark, odd_dir), capsys).count(
            "Generate posexplode"
        )
        == 1
    )


def test_search_pushes_down_date_filter_and_limits_before_shuffle(
    spark, odd_dir, capsys
):
    plan = get_executed_plan(JOBS["search_posts"](spark, odd_dir), capsys)
    assert "GreaterThanOrEqual(created," in plan
    assert "row_number(), 1000, Partial" in plan


def test_end_date_filter_is_pushed_down(spark, odd_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "LessThan(created," in get_executed_plan(
        JOBS["topic_word_cloud"](spark, odd_dir, until="2020-01-01"), capsys
    )


def test_book_filter_is_pushed_down_to_every_corpus_scan(
    spark, odd_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        JOBS["section_words"](spark, odd_dir, books=["dense"]), capsys
    )
    assert plan.count("EqualTo(book,dense)") == plan.count("/book_lines.parquet") == 2


def test_with_totals_uses_skew_join_for_hot_key(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    id_col = F.col("id")
    counts_df = spark.range(60_000).select(
        F.when(id_col % 3 > 0, id_col % 500).alias("book"), id_col.alias("n")
    )
    max_share_df = (
        with_totals(counts_df, "book")
        .groupBy("book")
        .agg(F.max(F.col("n") / F.col("total")))
    )
    assert "skew=true" in get_executed_plan(max_share_df, capsys)
