"""Build the document-term matrix of the posts in MLlib format and fit per-word regression weights."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.models.logistic import INTERCEPT_INDEX, RegressionConfig, fit_weights
from lexiloom.operators.matrices import (
    build_feature_vectors,
    rank_vocabulary,
    vector_to_cells,
)
from lexiloom.operators.tokens import count_by
from lexiloom.operators.topics import (
    CUSTOM_STOP_WORDS,
    HASHTAGS,
    clean_words,
    select_posts_in_scope,
    get_topic_names,
    remove_hashtags,
)
from lexiloom.plans.common import StopWordScope, read_archive
from lexiloom.runtime.filesystem import Location
from lexiloom.runtime.scratch import materialize, resolve_output_location, release
from lexiloom.sources.inputs import read_input
from lexiloom.sources.tables import Table


def topic_word_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = RegressionConfig.penalty,
    stored_matrix: str | None = None,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Estimate by logistic regression how strongly each word predicts each topic, controlling for other words.

    Trains on the topic posts that still have a word after cleaning and hashtag removal. ``weight`` is the change per
    occurrence in the log odds that a post is in the topic, and ``n`` is the word's count in that topic. Writes
    ``post_vocabulary``, ``post_vectors`` (``id``, ``topics`` and sparse MLlib ``features``) and ``word_weights``. If
    ``stored_matrix`` points to a previous output directory, the first two tables are reused and no text is read.
    """
    output = resolve_output_location(spark, output_dir)
    matrix_dir = (
        Location(spark, str(stored_matrix))
        if stored_matrix
        else _write_feature_matrix(spark, data_dir, output, **scope)
    )
    vocabulary = Table(matrix_dir / "post_vocabulary").read()
    vectors = Table(matrix_dir / "post_vectors").read()
    training_df = vectors.withColumnRenamed("topics", "labels")
    topics = get_topic_names(scope.get("hashtags", HASHTAGS))
    weights = fit_weights(
        training_df, vocabulary.count(), topics, RegressionConfig(penalty)
    ).withColumnRenamed("label", "topic")

    cells = vectors.withColumn("topic", F.explode("topics")).select(
        "topic", F.inline(vector_to_cells("features"))
    )
    counts = cells.groupBy("topic", "index").agg(
        F.sum(F.col("value").cast("bigint")).alias("n")
    )
    # Small enough to broadcast: one intercept per topic hashtag.
    intercepts = weights.filter(F.col("index") == INTERCEPT_INDEX).select(
        "topic", F.col("weight").alias("intercept")
    )
    word_weights = (
        weights.join(vocabulary, "index")
        .join(counts, ["topic", "index"], "left")
        .fillna(0, ["n"])
    )
    report = word_weights.join(F.broadcast(intercepts), "topic").select(
        "topic", "word", "n", "weight", "intercept"
    )
    return Table(output / "word_weights").replace(report)


def _write_feature_matrix(
    spark: SparkSession, data_dir: str, output: Location, **scope: Unpack[StopWordScope]
) -> Location:
    custom_stop_words = scope.pop("custom_stop_words", CUSTOM_STOP_WORDS)
    posts = remove_hashtags(
        select_posts_in_scope(read_archive(spark, data_dir), **scope)
    )
    tokens = clean_words(
        posts, read_input(spark, data_dir, "stop_words"), custom_stop_words
    )
    counts = materialize(count_by(tokens, "id", "topics", "word"))
    vocabulary = Table(output / "post_vocabulary").replace(rank_vocabulary(counts))
    Table(output / "post_vectors").replace(
        build_feature_vectors(counts, vocabulary, vocabulary.count(), ["id", "topics"])
    )
    release(counts)
    return output
