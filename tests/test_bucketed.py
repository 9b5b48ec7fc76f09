"""Tests for word counts stored in bucketed tables. All books are synthetic."""

import pytest
from pyspark.sql import functions as F

from lexiloom.plans import keywords
from lexiloom.plans.keywords import bucketed_term_frequency, bucketed_tf_idf
from tests.building import write_inputs, book, collect_sorted_rows
from tests.comparing import SQL_BY_JOB, assert_matches_sql


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return the input and bucketed-table directories of a skewed corpus where one book has over half of all counts."""
    base_dir = tmp_path_factory.mktemp("bucketed")
    lines = book("serial", (f"w{i} the" for i in range(4000)))
    lines += [
        line
        for title in range(60)
        for line in book(str(title), (f"w{title * n} the" for n in range(50)))
    ]
    data_dir = write_inputs(base_dir, book_lines=lines)
    output_dir = base_dir / "the user's tables"
    bucketed_term_frequency(spark, data_dir, output_dir)
    return data_dir, output_dir


def test_totals_join_avoids_shuffle_and_skewed_book_is_split(
    spark, stored, as_on_a_cluster, capsys
):
    result_df = bucketed_term_frequency(spark, *stored)
    row_count = assert_matches_sql(
        result_df.toArrow(), SQL_BY_JOB["term_frequency"], stored[0]
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            result_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism and max(
        partition_sizes
    ) < 2.5 * row_count / len(partition_sizes)


def test_tf_idf_for_selected_books_reuses_stored_tables(spark, stored, monkeypatch):
    monkeypatch.delattr(keywords, "read_book_counts")
    tf_idf = bucketed_tf_idf(spark, *stored, books=["7"]).toArrow()
    assert (
        assert_matches_sql(
            tf_idf, f"FROM ({SQL_BY_JOB['word_tf_idf']}) WHERE book = '7'", stored[0]
        )
        == 51
    )
    assert spark.catalog.listTables() == []


def test_recomputes_counts_when_corpus_changes(spark, tmp_path):
    bucketed_term_frequency(
        spark,
        write_inputs(tmp_path, book_lines=book("A", ["one one"])),
        tmp_path / "out",
    )
    result_df = bucketed_term_frequency(
        spark, write_inputs(tmp_path, book_lines=book("B", ["two"])), tmp_path / "out"
    )
    assert collect_sorted_rows(result_df) == [("A", "one", 2, 2), ("B", "two", 1, 1)]
