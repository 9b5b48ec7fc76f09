import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexiloom.functions.text import has_word, hashtags_in, is_heading, letters, words
from lexiloom.operators.tokens import drop_stop_words, ngrams, tokenize
from lexiloom.operators.topics import get_topic_names
from tests import brute_force
from tests.building import make_df, collect_sorted_rows


def evaluate_on_texts(spark, column_func, texts):
    df = make_df(spark, "place int, text string", enumerate(texts))
    return [
        value
        for _, value in collect_sorted_rows(df.select("place", column_func("text")))
    ]


def test_words(spark):
    # The post is synthetic.
    expected = {
        "RT @ann_b: Love #PlantBased &amp; fries https://t.co/Ab1": "rt ann_b love plantbased amp fries https t.co ab1",
        "It's 3.5 or 1,000 plant-based café": "it's 3.5 or 1,000 plant based café",
        "don’t _very_ u.s.a. 🌱 a.1 end.Next": "don’t _very_ u.s.a a 1 end.next",
        "": "",
        None: "",
    }
    assert evaluate_on_texts(spark, words, expected) == [
        text.split() for text in expected.values()
    ]


@pytest.mark.parametrize("piece", ["a0", "a.b", "_", "1,0"])
def test_very_long_word_is_not_split(spark, piece):
    assert evaluate_on_texts(spark, words, [piece * 100_000]) == [[piece * 100_000]]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aZé\u0301𝐚7٣_'’.,- \n", max_size=12), min_size=60, max_size=60)
)
def test_possessive_regex_matches_reference_tokenizer(spark, texts):
    expected = [brute_force.words(text) for text in texts]
    assert evaluate_on_texts(spark, words, texts) == expected
    assert evaluate_on_texts(spark, has_word, texts) == [
        bool(tokens) for tokens in expected
    ]


def test_letters(spark):
    assert evaluate_on_texts(
        spark, letters, ["4th", "café", "_very_", "it's", "2020"]
    ) == ["th", "caf", "very", "it's", None]


def test_hashtags(spark):
    texts = ["#Protein #protein x#gym-day", "#protein_bar # #été", None]
    assert evaluate_on_texts(spark, hashtags_in, texts) == [
        ["protein", "gym"],
        ["protein_bar", "été"],
        [],
    ]


def test_headings(spark):
    texts = [
        "CHAPTER IV",
        "Chapter closes",
        "Chapter One",
        " Chapter 1",
        "x\nchapter 1",
        None,
    ]
    assert evaluate_on_texts(spark, is_heading, texts) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_topic_names():
    assert get_topic_names(["#Vegan", "keto", "VEGAN"]) == ["vegan", "keto"]
    with pytest.raises(ValueError, match="list of hashtags"):
        get_topic_names("vegan")


def test_tokenize_can_keep_rows_without_tokens(spark):
    texts_df = make_df(spark, "id int, body string", [(1, "b a"), (2, "?")])
    assert collect_sorted_rows(tokenize(texts_df, "body")) == [(1, 1, "b"), (1, 2, "a")]
    assert collect_sorted_rows(tokenize(texts_df, "body", keep_wordless=True))[-1] == (
        2,
        None,
        None,
    )


@pytest.mark.parametrize("n", [1, 3])
def test_ngrams_do_not_span_documents(spark, n):
    texts = ["a b, c\nd", "e f", None]
    expected = [
        (doc_id, pos, *ngram)
        for doc_id, text in enumerate(texts)
        for pos, ngram in enumerate(brute_force.runs(brute_force.words(text), n), 1)
    ]
    assert (
        collect_sorted_rows(
            ngrams(make_df(spark, "id int, text string", enumerate(texts)), n)
        )
        == expected
    )


def test_drop_stop_words_is_case_sensitive_and_keeps_nulls(spark):
    tokens_df = make_df(spark, "word string", [("the",), ("tofu",), ("rt",), (None,)])
    stop_words_df = make_df(
        spark, "word string", [("the",), ("the",), ("Tofu",), (None,)]
    )
    assert collect_sorted_rows(
        drop_stop_words(tokens_df, stop_words_df, extra=["rt"])
    ) == [(None,), ("tofu",)]
