"""Test trained models against brute-force results and data with known structure. All posts built here are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest
import regex
from lexiloom.models.themes import get_top_theme_words, fit_theme_model
from lexiloom.plans.common_sql import POST_CTES
from lexiloom.sources.tables import read_table
from tests.building import at, make_df

EXAMPLES_SQL = f"""
WITH {POST_CTES}
SELECT id, topic, text, utc < '2019-07-01' FROM topic_posts WHERE NOT is_retweet
QUALIFY count(*) OVER (PARTITION BY id) = 1
"""

AUTHOR_WORDS_SQL = f"""
WITH {POST_CTES}
SELECT screen_name, word FROM unique_posts JOIN clean_words USING (id) WHERE NOT is_retweet AND screen_name IS NOT NULL
"""


def test_theme_model_finds_rare_word_theme_in_large_vocabulary(spark):
    permutation = np.random.default_rng(0).permutation
    rows = []
    for theme, vocab_size, occurrences in [("common", 66_000, 4), ("rare", 6000, 3)]:
        for repetition in range(occurrences):
            indexed_word_ids = enumerate(permutation(vocab_size).tolist())
            rows += [
                (f"{theme} {repetition} {position // 1000}", f"{theme}{word_id}", 1)
                for position, word_id in indexed_word_ids
            ]
    model = fit_theme_model(
        make_df(spark, "id string, word string, n bigint", rows), "id", 2
    )
    top_word_prefixes = {
        (row.theme, row.word.rstrip("0123456789"))
        for row in get_top_theme_words(model).collect()
    }
    assert model.count() == 72_001 and sorted(
        prefix for _, prefix in top_word_prefixes
    ) == ["common", "rare"]
