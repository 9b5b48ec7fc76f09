"""Test per-row word counting, which avoids a per-task hash table of (document, word) keys. Posts are synthetic."""

import re

import pytest

from lexiloom.jobs import JOBS
from lexiloom.operators.tokens import count_by, count_words, tokenize
from tests.building import write_inputs, make_df, post, collect_sorted_rows


@pytest.mark.parametrize("keep_wordless", [False, True])
def test_count_words_matches_grouped_token_counts(spark, keep_wordless):
    texts_df = make_df(
        spark,
        "id int, text string",
        enumerate([None, "", "?!", "one", "b a B é c b a", "x y " * 5000]),
    )
    expected_df = count_by(
        tokenize(texts_df, keep_wordless=keep_wordless), "id", "word"
    )
    actual_df = count_words(texts_df, keep_wordless=keep_wordless)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "job",
    [
        "topic_word_correlations",
        "rescore_posts",
        "topic_dtm",
        "cast_dtm",
        "post_tf_idf",
    ],
)
def test_plans_do_not_aggregate_by_post_and_word(spark, tmp_path, written_plans, job):
    posts = [post(1, "#protein whey whey")]
    JOBS[job](
        spark,
        write_inputs(
            tmp_path, posts=posts, stop_words=[], afinn=[("whey", 1)], lexicon_files=[]
        ),
    )
    aggregate_pattern = (
        r"Aggregate\(keys=\[[^\]]*\bid#\d+, word#\d+\], functions=\[count"
    )
    assert written_plans and not any(
        re.search(aggregate_pattern, plan) for plan in written_plans
    )
