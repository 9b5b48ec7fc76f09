"""Vocabulary analysis by hashtag topic.

A post belongs to one topic for each selected hashtag it contains. Word-level jobs exclude both standard and custom
stop words. See ``common`` for the ``scope`` options each job accepts.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import DECIMALS, pearson
from lexiloom.functions.text import letters
from lexiloom.functions.times import utc_month
from lexiloom.operators.comparison import (
    compare_counts_to_baseline,
    divergence,
    compare_proportions_to_baseline,
    vocabulary_shift,
)
from lexiloom.operators.cooccurrence import post_correlations
from lexiloom.operators.frequency import tf_idf
from lexiloom.operators.joins import labels
from lexiloom.operators.matrices import index_vocabulary, to_sparse_rows
from lexiloom.operators.ranking import get_top_k
from lexiloom.operators.statistics import correlation_test
from lexiloom.operators.tokens import count_by, drop_stop_words, ngrams
from lexiloom.operators.topics import (
    BASELINE,
    CUSTOM_STOP_WORDS,
    HASHTAGS,
    SINCE,
    in_period,
    get_latest_posts,
    topic_name,
    get_topic_names,
    with_topic_share,
)
from lexiloom.plans.common import (
    StopWordScope,
    PostScope,
    WordScope,
    read_archive,
    read_topic_counts,
    read_topic_posts,
    read_topic_words,
)
from lexiloom.runtime.scratch import materialize, resolve_output_location
from lexiloom.sources.inputs import read_input
from lexiloom.sources.tables import Table

# Noise tokens from URLs, repost markers and HTML entities, plus the default hashtags, which appear in every post of
# their topic.
PERIOD_STOP_WORDS = ("http", "https", "rt", "amp", "gt", *HASHTAGS)


def search_posts(
    spark: SparkSession, data_dir: str, *, limit: int = 1000, **scope: Unpack[PostScope]
) -> DataFrame:
    """Return the latest posts for each hashtag, ranked from 1, breaking timestamp ties by id."""
    latest_posts = get_latest_posts(
        read_archive(spark, data_dir, "screen_name"), limit, **scope
    )
    return latest_posts.select("topic", "id", "rank", "created", "screen_name", "text")


def tidy_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **scope: Unpack[StopWordScope],
) -> DataFrame:
    """Tokenize each topic's posts into one row per word, excluding stop words.

    Writes ``tidy_posts``, partitioned by topic and including ``created``. Other jobs accept it as ``stored_words``.
    """
    table = Table(resolve_output_location(spark, output_dir) / "tidy_posts", ["topic"])
    return table.replace(read_topic_words(spark, data_dir, **scope)).drop("created")


def topic_word_proportions(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Compare each word's proportion in a topic with its proportion in the baseline topic.

    Words are first normalized to their letters-only form; those with no letters are grouped under a null word.
    Every word in any topic gets one row per non-baseline topic. A proportion is null where the word is absent.
    """
    tokens, comparison_topics = _read_alphabetic_words(spark, data_dir, baseline, scope)
    return compare_proportions_to_baseline(
        tokens, "topic", comparison_topics, topic_name(baseline)
    )


def topic_divergence(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Measure how much each shared word's proportion differs between a topic and the baseline topic."""
    return divergence(
        topic_word_proportions(spark, data_dir, baseline=baseline, **scope)
    )


def topic_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Test the correlation between each topic's word proportions and the baseline's, over their shared words."""
    tokens, comparison_topics = _read_alphabetic_words(spark, data_dir, baseline, scope)
    # Proportions are counts scaled by a per-topic constant, so correlating the counts gives the same result.
    counts = compare_counts_to_baseline(
        tokens, "topic", comparison_topics, topic_name(baseline)
    )
    all_topic_counts = counts.unionByName(
        labels(spark, "topic", comparison_topics), allowMissingColumns=True
    )
    return correlation_test(all_topic_counts, "n", "baseline_n", ["topic"])


def topic_correlation_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Correlate each topic's word counts with the baseline's by month, to track vocabulary similarity over time."""
    tokens, comparison_topics = _read_alphabetic_words(spark, data_dir, baseline, scope)
    monthly_tokens = tokens.withColumn("month", utc_month("created"))
    counts = compare_counts_to_baseline(
        monthly_tokens, "topic", comparison_topics, topic_name(baseline), ["month"]
    )
    r = pearson(F.col("n"), F.col("baseline_n"))
    observed_counts = counts.filter(F.col("n").isNotNull())
    return observed_counts.groupBy("month", "topic").agg(
        F.count("baseline_n").alias("n"), F.round(r, DECIMALS).alias("r")
    )


def period_study(
    spark: SparkSession,
    data_dir: str,
    *,
    hashtags: Sequence[str] = HASHTAGS,
    earlier: Sequence[str] = (SINCE, "2019-01-01"),
    later: Sequence[str] = ("2019-01-01", "2020-01-01"),
    custom_stop_words: Sequence[str] = PERIOD_STOP_WORDS,
    stored_words: str | None = None,
) -> DataFrame:
    """Measure the shift in each topic's word proportions between two periods, using a custom stop word list.

    Each period is a half-open date range ``[start, end)``, and the two may overlap. Words are normalized to their
    letters-only form.
    """
    if any(len(period) != 2 or period[0] >= period[1] for period in (earlier, later)):
        raise ValueError(
            f"a period is a start and a later end, got {earlier} and {later}"
        )
    date_range = min(earlier[0], later[0]), max(earlier[1], later[1])
    tokens = read_topic_words(
        spark, data_dir, hashtags, *date_range, custom_stop_words, stored_words
    )
    return vocabulary_shift(
        tokens.withColumn("word", letters("word")),
        "topic",
        in_period(*earlier),
        in_period(*later),
    )


def topic_word_cloud(
    spark: SparkSession, data_dir: str, *, top: int = 100, **scope: Unpack[WordScope]
) -> DataFrame:
    """Return the most frequent words in each topic, with their proportions as word cloud weights."""
    counts = count_by(read_topic_words(spark, data_dir, **scope), "topic", "word")
    return get_top_k(
        with_topic_share(counts, "share"), top, [F.desc("n"), "word"], ["topic"]
    )


def topic_dtm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Build a sparse document-term matrix of each topic's posts. Writes ``topic_dtm``, partitioned by topic."""
    word_counts = read_topic_counts(spark, data_dir, **scope)
    return Table(
        resolve_output_location(spark, output_dir) / "topic_dtm", ["topic"]
    ).replace(word_counts)


def cast_dtm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Encode each post as a sparse count vector of its topic's words. Writes ``vocabulary``, partitioned by topic."""
    word_counts = materialize(read_topic_counts(spark, data_dir, **scope))
    table = Table(resolve_output_location(spark, output_dir) / "vocabulary", ["topic"])
    return to_sparse_rows(
        word_counts,
        table.replace(index_vocabulary(word_counts, ["topic"])),
        "id",
        ["topic"],
    )


def post_tf_idf(
    spark: SparkSession, data_dir: str, **scope: Unpack[WordScope]
) -> DataFrame:
    """Compute TF-IDF within each topic, treating each post as a document."""
    return tf_idf(
        materialize(read_topic_counts(spark, data_dir, **scope)),
        "id",
        "word",
        ["topic"],
    )


def topic_bigram_network(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = 3,
    custom_stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
    **scope: Unpack[PostScope],
) -> DataFrame:
    """Build each topic's directed edge list from bigrams that have no stop words and occur over ``above`` times."""
    bigrams = ngrams(read_topic_posts(spark, data_dir, **scope), 2)
    stop_words = read_input(spark, data_dir, "stop_words")
    filtered_bigrams = drop_stop_words(
        bigrams, stop_words, ["word1", "word2"], custom_stop_words
    )
    return (
        count_by(filtered_bigrams, "topic", "word1", "word2")
        .filter(F.col("n") > above)
        .toDF("topic", "src", "dst", "n")
    )


def topic_word_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 10,
    cutoff: float = 0.15,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Return the word pairs that co-occur in each topic's posts with a phi coefficient above ``cutoff``."""
    return post_correlations(
        read_topic_counts(spark, data_dir, **scope),
        min_count,
        cutoff,
        ["topic"],
        counted=True,
    )


def _read_alphabetic_words(
    spark: SparkSession, data_dir: str, baseline: str, scope: WordScope
) -> tuple[DataFrame, list[str]]:
    """Return the letters-only tokens of the selected topics and the baseline, plus the non-baseline topic names."""
    topics = get_topic_names(scope.get("hashtags", HASHTAGS))
    tokens = read_topic_words(
        spark, data_dir, **{**scope, "hashtags": [*topics, baseline]}
    )
    return tokens.withColumn("word", letters("word")), [
        name for name in topics if name != topic_name(baseline)
    ]
