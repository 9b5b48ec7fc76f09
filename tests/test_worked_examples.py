"""Test job outputs and arguments against small, hand-calculated examples. The posts are synthetic."""

import pytest

from lexiloom.operators.sentiment import get_distinctive_words
from lexiloom.plans import book_sentiment, correlations, keywords, networks, topics
from lexiloom.sources.tables import read_table
from tests.building import write_inputs, book, make_df, post, collect_sorted_rows

POSTS = [
    "RT Love the #PlantBased burger &amp; tofu https://t.co/9",
    "#plantbased burger burger, not bad",
    "#plantbased tofu burger #protein",
    "#vegetarian burger burger burger tofu",
    "4th #vegetarian café: love tofu 2020",
    "#protein shake, no burger, love love love",
]
BOOK_A = "Chapter I|good tofu is not|bad tofu||good tofu burger|CHAPTER 2|never good burger|bad shake".split(
    "|"
)


def approx(*values):
    return pytest.approx(values, abs=1e-6)


@pytest.fixture(scope="module")
def examples(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("examples"),
        posts=[post(post_id, text) for post_id, text in enumerate(POSTS, 1)],
        book_lines=book("A", BOOK_A)
        + book("B", ["not bad not bad", "love shake"])
        + book("C", ["not good shake"]),
        stop_words=[(word,) for word in "the is no not never".split()],
        afinn=[("good", 3), ("love", 3), ("bad", -3)],
    )


def test_topic_correlation_statistics(spark, examples):
    protein, vegetarian = collect_sorted_rows(topics.topic_correlation(spark, examples))
    assert protein == approx(
        "protein", 5, -0.412514, -0.784340, 3, 0.490072, -0.949289, 0.738543
    )
    assert vegetarian == approx(
        "vegetarian", 4, 0.984732, 8.0, 2, 0.015268, 0.441243, 0.999695
    )


def test_word_proportions_with_custom_hashtags_and_baseline(spark, examples):
    proportions_df = topics.topic_word_proportions(
        spark, examples, hashtags=["#Vegetarian"], baseline="#Protein"
    )
    assert collect_sorted_rows(
        proportions_df.filter("word IS NULL OR word IN ('love', 'shake', 'bad')")
    ) == [
        ("vegetarian", None, 1 / 11, None),
        ("vegetarian", "love", 1 / 11, 3 / 10),
        ("vegetarian", "shake", None, 1 / 10),
    ]


def test_search_applies_hashtags_since_and_limit(spark, examples):
    result_df = topics.search_posts(
        spark, examples, hashtags=["protein"], since="2020-02-10", limit=1
    )
    assert collect_sorted_rows(result_df.select("topic", "id", "rank")) == [
        ("protein", "3", 1)
    ]
    assert topics.search_posts(spark, examples, since="2020-02-11").isEmpty()


@pytest.mark.parametrize("limit", [2, 3])
def test_search_extends_lookback_for_low_volume_topic(spark, tmp_path, limit):
    busy_posts = [
        post(f"busy{day}", "#busy", f"2020-01-0{day}") for day in range(1, 10)
    ]
    quiet_posts = [
        post(f"quiet{day}", "#quiet", f"2016-01-0{day}") for day in range(1, 5)
    ]
    data_dir = write_inputs(
        tmp_path, posts=busy_posts + quiet_posts + [busy_posts[-1]] * 20
    )
    result_df = topics.search_posts(
        spark, data_dir, hashtags=["busy", "quiet", "unused"], limit=limit
    )
    assert collect_sorted_rows(result_df.select("id")) == [
        (row["id"],) for row in busy_posts[-limit:] + quiet_posts[-limit:]
    ]


def test_cast_dtm_returns_sparse_vectors_and_writes_vocabulary(
    spark, examples, tmp_path
):
    vectors_df = topics.cast_dtm(spark, examples, tmp_path, hashtags=["protein"])
    vocabulary_df = read_table(spark, tmp_path / "vocabulary").select("index", "word")
    assert collect_sorted_rows(vocabulary_df) == list(
        enumerate("burger love plantbased protein shake tofu".split())
    )
    assert collect_sorted_rows(vectors_df)[1] == (
        "protein",
        "6",
        6,
        [0, 1, 3, 4],
        [1, 3, 1, 1],
    )


def test_tf_idf_is_not_smoothed(spark, examples):
    weights = {
        (row.book, row.word): row.tf_idf
        for row in keywords.word_tf_idf(spark, examples).collect()
    }
    assert (weights["A", "tofu"], weights["A", "good"], weights["B", "bad"]) == approx(
        0.183102, 0.067578, 0.135155
    )
    assert weights["B", "not"] == weights["C", "shake"] == 0


def test_negation_contribution_spans_lines_and_preserves_score_sign(spark, examples):
    result_df = book_sentiment.negation_contribution(spark, examples, negators=["not"])
    assert collect_sorted_rows(result_df) == [
        ("not", "bad", -3, 3, -9, False, 1, 1),
        ("not", "good", 3, 1, 3, True, 2, 2),
    ]


def test_afinn_trajectory_omits_blocks_without_lexicon_matches(spark, examples):
    blocks_df = book_sentiment.afinn_trajectory(
        spark, examples, books=["A"], block_lines=2
    )
    assert collect_sorted_rows(blocks_df.select("index", "sentiment")) == [
        (1, 0),
        (2, 3),
        (3, 3),
        (4, -3),
    ]


def test_word_correlations_include_pairs_without_cooccurrence(spark, examples):
    pairs = correlations.word_correlations(
        spark, examples, section_lines=2, min_count=2
    ).collect()
    corr_by_pair = {(row.item1, row.item2): row.correlation for row in pairs}
    assert len(corr_by_pair) == 12
    assert (
        corr_by_pair["bad", "burger"],
        corr_by_pair["burger", "bad"],
        corr_by_pair["good", "tofu"],
    ) == approx(-1, -1, 0.577350)


def test_network_jobs_write_vertex_tables(spark, examples, tmp_path):
    correlations.correlation_network(
        spark, examples, tmp_path, cutoff=0.5, section_lines=2, min_count=2
    )
    networks.bigram_network(spark, examples, tmp_path, above=1)
    correlation_vertices_df = read_table(spark, tmp_path / "correlation_vertices")
    assert collect_sorted_rows(correlation_vertices_df) == [
        ("A", "burger"),
        ("A", "good"),
        ("A", "tofu"),
    ]
    assert collect_sorted_rows(read_table(spark, tmp_path / "bigram_vertices")) == [
        ("good",),
        ("tofu",),
    ]


def test_comparison_cloud_weights(spark):
    counts = [
        ("good", "positive", 3),
        ("fine", "positive", 1),
        ("bad", "negative", 1),
        ("fine", "negative", 1),
    ]
    cloud_df = get_distinctive_words(
        make_df(spark, "word string, sentiment string, n bigint", counts), 100
    )
    assert collect_sorted_rows(cloud_df) == [
        ("bad", "negative", 0.25, 2),
        ("fine", "negative", 0.125, 3),
        ("good", "positive", 0.375, 1),
    ]
