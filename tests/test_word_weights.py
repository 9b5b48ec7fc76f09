"""Test the stored document-term matrix and the logistic regression fitted on it. Posts built here are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from lexiloom.models.logistic import RegressionConfig, fit_weights
from lexiloom.plans.word_weights import topic_word_weights
from lexiloom.plans.word_weights_sql import POST_VECTOR_CELLS_SQL
from lexiloom.runtime.scratch import materialize
from lexiloom.sources.tables import read_table
from tests.building import write_inputs, post, collect_sorted_rows
from tests.comparing import fetch_sql_rows


def excess_loss(matrix, labels, weights, l2_penalty):
    """Return the regularized logistic loss of `weights` (intercept first) minus the minimum loss.

    The minimum is computed to high precision by accelerated gradient descent.
    """
    matrix = np.column_stack([np.ones(len(matrix)), matrix])
    (rows, columns), penalties = np.nonzero(matrix), np.append(
        0, np.full(matrix.shape[1] - 1, l2_penalty)
    )
    values = matrix[rows, columns]
    signs = np.where(labels, 1, -1)

    def loss_and_gradient(params):
        margins = signs * np.bincount(rows, values * params[columns])
        data_gradient = np.bincount(
            columns, values * (-signs / (1 + np.exp(margins)))[rows], len(params)
        ) / len(matrix)
        return (
            np.logaddexp(0, -margins).mean() + penalties @ params**2,
            data_gradient + 2 * penalties * params,
        )

    curvature = matrix.T @ matrix.sum(axis=1) / (4 * len(matrix)) + 2 * penalties
    current = lookahead = np.zeros(len(penalties))
    for _ in range(1500):
        previous = current
        current = lookahead - loss_and_gradient(lookahead)[1] / curvature
        lookahead = current + 0.9 * (current - previous)
    min_loss, gradient = loss_and_gradient(current)
    assert np.abs(gradient).max() < 1e-7
    return loss_and_gradient(np.array(weights))[0] - min_loss


@pytest.fixture(scope="module")
def study(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("weights")
    return (
        output_dir,
        collect_sorted_rows(topic_word_weights(spark, data_dir, output_dir)),
        fetch_sql_rows(POST_VECTOR_CELLS_SQL, data_dir),
    )


def test_stored_vectors_match_word_counts_and_work_with_mllib(spark, study):
    output_dir, _, cells = study
    vectors_df = read_table(spark, output_dir / "post_vectors")
    vocabulary = dict(
        read_table(spark, output_dir / "post_vocabulary")
        .select("index", "word")
        .collect()
    )
    assert sorted(vocabulary) == list(range(vectors_df.first().features.size))
    assert sorted(cells) == sorted(
        (post_id, sorted(topics), vocabulary[index], n)
        for post_id, topics, features in vectors_df.collect()
        for index, n in zip(features.indices, features.values)
    )
    labelled_df = vectors_df.withColumn(
        "label", F.array_contains("topics", "protein").cast("double")
    )
    assert NaiveBayes().fit(labelled_df).numFeatures == len(vocabulary)


def test_fitted_weights_minimize_loss_for_each_topic(study):
    _, report, cells = study
    post_index, word_index = (
        {key: i for i, key in enumerate(sorted({cell[field] for cell in cells}))}
        for field in (0, 2)
    )
    matrix = np.zeros((len(post_index), len(word_index)), np.float32)
    topics_by_post = {}
    counts = Counter()
    for post_id, topics, word, n in cells:
        matrix[post_index[post_id], word_index[word]], topics_by_post[post_id] = (
            n,
            topics,
        )
        counts.update({(topic, word): n for topic in topics})
    for topic in ("plantbased", "protein", "vegetarian"):
        _, reported_words, occurrences, weights, intercepts = zip(
            *(row for row in report if row[0] == topic)
        )
        assert list(zip(reported_words, occurrences)) == [
            (word, counts[topic, word]) for word in word_index
        ]
        labels = [topic in topics_by_post[post_id] for post_id in post_index]
        assert excess_loss(matrix, labels, [*set(intercepts), *weights], 0.0005) < 1e-4


def test_weights_beyond_max_dense_are_fitted_in_dataframes(spark):
    rng = np.random.default_rng(0)
    matrix = rng.poisson(0.6 / np.arange(1, 21), (200, 20))
    labels = matrix @ rng.normal(size=20) + rng.normal(size=200) > 0
    rows = [
        (
            row_id,
            ["all", "some"] if is_positive else ["all"],
            SparseVector(20, np.flatnonzero(row), row[row > 0]),
        )
        for row_id, (row, is_positive) in enumerate(zip(matrix, labels))
    ]
    train_df = spark.createDataFrame(rows, ["id", "labels", "features"])
    config = RegressionConfig(0.05, max_dense=3)
    weights_df = fit_weights(
        materialize(train_df.coalesce(1)), 20, ["all", "none", "some"], config
    )
    fitted_labels, _, weights = zip(*collect_sorted_rows(weights_df))
    assert (
        set(fitted_labels) == {"some"}
        and excess_loss(matrix, labels, weights, 0.05) < 1e-4
    )
    assert excess_loss(matrix, labels, [*weights[:4], *[0] * 17], 0.05) > 1e-3


def test_fits_from_stored_matrix_without_inputs_and_skips_single_class_topics(
    spark, tmp_path
):
    texts = [
        "#protein shake",
        "#protein #vegetarian tofu tofu",
        "#vegetarian the",
        None,
    ]
    data_dir = write_inputs(
        tmp_path, posts=map(post, range(4), texts), stop_words=[("the", "x")]
    )
    assert (
        topic_word_weights(
            spark, data_dir, tmp_path / "none", hashtags=["unheard"]
        ).collect()
        == []
    )
    topic_word_weights(spark, data_dir, tmp_path / "first")
    shake, tofu = collect_sorted_rows(
        topic_word_weights(spark, "nowhere", stored_matrix=tmp_path / "first")
    )
    assert (shake[:3], tofu[:3]) == (
        ("vegetarian", "shake", 0),
        ("vegetarian", "tofu", 2),
    ) and shake[3] < 0 < tofu[3]
