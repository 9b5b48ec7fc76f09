"""Tests for word segmentation of text without spaces. All texts and posts are synthetic."""

import random

import pytest
from lexiloom.plans.posts import tokenize_words
from lexiloom.plans.unspaced import learn_vocabulary, segment_words, split_hashtags
from tests.building import write_inputs, post, collect_sorted_rows

VOCABULARY = "word string, n bigint"
TEXTS = "id bigint, text string"


def test_segments_known_words_using_stored_vocabulary(spark, tmp_path):
    training_texts = [
        "我 喜欢 豆腐",
        "#豆腐 #スープ が 好き",
        "กิน ข้าว to fu",
        "我喜欢吃豆腐",
    ]
    learn_vocabulary(
        spark,
        write_inputs(tmp_path / "old", posts=map(post, range(4), training_texts)),
        tmp_path,
        longest_run=4,
    )
    texts = [
        "Tofu: 我喜欢吃豆腐!",
        "豆腐スープが好き it's 3.5",
        "กินข้าว",
        "vegan豆腐burger",
        "tofu σαλάτα 두부",
        None,
    ]
    data_dir = write_inputs(tmp_path / "new", posts=map(post, range(6), texts))
    expected = [
        "tofu 我 喜欢 吃 豆腐",
        "豆腐 スープ が 好き it's 3.5",
        "กิน ข้าว",
        "vegan 豆腐 burger",
        "tofu σαλάτα 두부",
    ]
    assert collect_sorted_rows(
        segment_words(spark, data_dir, stored_vocabulary=tmp_path / "vocabulary")
    ) == [
        (str(post_id), pos, word)
        for post_id, text in enumerate(expected)
        for pos, word in enumerate(text.split(), 1)
    ]


def test_posts_in_space_delimited_scripts_are_unchanged(spark, data_dir):
    tokenized = collect_sorted_rows(
        tokenize_words(spark, data_dir).select("id", "pos", "word")
    )
    segmented = collect_sorted_rows(segment_words(spark, data_dir))
    excluded_ids = {
        post_id
        for post_id, _, word in tokenized
        if max(word) >= "\N{THAI CHARACTER KO KAI}"
    }
    assert [row for row in segmented if row[0] not in excluded_ids] == [
        row for row in tokenized if row[0] not in excluded_ids
    ]
    assert "".join(row[2] for row in segmented) == "".join(row[2] for row in tokenized)


def test_hashtags_are_split_using_vocabulary_from_post_text(spark, tmp_path):
    texts = [
        "a plant based meal, no meat, prep",
        "@mealprep http://t.co/mealprep #MealPrep #plantbased",
    ]
    texts += [
        "notable no table",
        "#PlantBased #plantbased #no_meat2020 #planty #notable #zyx_mealprep #_",
        None,
    ]
    data_dir = write_inputs(
        tmp_path, posts=[*map(post, range(5), texts), post(3, texts[3])]
    )
    assert collect_sorted_rows(split_hashtags(spark, data_dir)) == [
        ("_", 1, []),
        ("mealprep", 1, ["meal", "prep"]),
        ("no_meat2020", 1, ["no", "meat", "2020"]),
        ("notable", 1, ["notable"]),
        ("plantbased", 2, ["plant", "based"]),
        ("planty", 1, ["planty"]),
        ("zyx_mealprep", 1, ["zyx", "meal", "prep"]),
    ]
