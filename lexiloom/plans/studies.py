"""End-to-end pipelines that persist each stage as a table for downstream stages to read.

In the hashtag and corpus studies, each table stores a fingerprint of its inputs and arguments. A rerun reuses
completed tables and builds the missing ones. If the fingerprint has changed, all tables are rebuilt.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score, pearson, total
from lexiloom.functions.text import is_heading, letters
from lexiloom.operators.comparison import (
    compare_group_pairs,
    compare_counts_to_baseline,
    divergence,
    compare_proportions_to_baseline,
)
from lexiloom.operators.frequency import tf_idf
from lexiloom.operators.lines import (
    SECTION_LINES,
    ngrams_across_lines,
    number_lines,
    get_section_index,
)
from lexiloom.operators.ranking import get_latest_records
from lexiloom.operators.tokens import count_by, drop_stop_words, tokenize
from lexiloom.operators.topics import (
    BASELINE,
    CUSTOM_STOP_WORDS,
    HASHTAGS,
    SINCE,
    clean_words,
    explode_topics,
    topic_name,
    get_topic_names,
)
from lexiloom.plans.common import WordScope, read_feed, read_topic_words
from lexiloom.plans.topics import (
    topic_correlation,
    topic_dtm,
    topic_word_cloud,
    topic_word_proportions,
)
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.archive import parsed_once
from lexiloom.sources.inputs import validate_inputs, fingerprint_inputs, read_input
from lexiloom.sources.quarantine import filter_valid_rows, rejected
from lexiloom.sources.statuses import DELIVERY_COLUMNS, RECENCY_COLUMNS
from lexiloom.sources.tables import Table


def hashtag_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hashtags: Sequence[str] = HASHTAGS,
    since: str = SINCE,
    until: str | None = None,
    custom_stop_words: Sequence[str] = CUSTOM_STOP_WORDS,
    baseline: str = BASELINE,
) -> DataFrame:
    """Run the hashtag pipeline from raw statuses to a per-topic report.

    Writes ``rejected_deliveries``, ``posts``, ``tokens``, ``word_shares`` and ``report`` under
    ``hashtag_study``. The report contains each topic's post count, token count after stop word removal, distinct
    word count and the Pearson correlation ``r`` of its word counts with the baseline's.
    """
    topics, baseline = get_topic_names(
        [*get_topic_names(hashtags), baseline]
    ), topic_name(baseline)
    input_names = ("status_feed", "stop_words")
    validate_inputs(spark, data_dir, *input_names)
    scope = topics, since, until, sorted(custom_stop_words)
    fingerprint = fingerprint_inputs(
        spark, data_dir, *input_names, scope=scope, baseline=baseline
    )
    stop_words = read_input(spark, data_dir, "stop_words")
    output_location = resolve_output_location(spark, output_dir) / "hashtag_study"

    with parsed_once(read_feed(spark, data_dir)) as parsed:
        Table(output_location / "rejected_deliveries").ensure(
            lambda: rejected(parsed, DELIVERY_COLUMNS), fingerprint
        )
        posts = Table(output_location / "posts").ensure(
            lambda: get_latest_records(
                filter_valid_rows(parsed).drop("payload"), ["id"], RECENCY_COLUMNS
            ),
            fingerprint,
        )
    topic_posts = explode_topics(
        posts.select("id", "created", "text"), topics, since, until
    )
    tokens = Table(output_location / "tokens", ["topic"]).ensure(
        lambda: clean_words(topic_posts, stop_words, custom_stop_words), fingerprint
    )
    words = tokens.withColumn("word", letters("word"))
    Table(output_location / "word_shares", ["topic"]).ensure(
        lambda: compare_proportions_to_baseline(words, "topic", topics, baseline),
        fingerprint,
    )
    return Table(output_location / "report").ensure(
        lambda: _build_topic_report(
            topic_posts, compare_counts_to_baseline(words, "topic", topics, baseline)
        ),
        fingerprint,
    )


def community_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline: str = BASELINE,
    **scope: Unpack[WordScope],
) -> DataFrame:
    """Compare topics pairwise, running all vocabulary analyses from one token table with stop words removed.

    If ``stored_words`` is set, no posts are read; otherwise the job first writes ``words``. It then writes
    ``word_shares``, ``divergence``, ``correlation_tests``, ``cloud_weights``, ``topic_dtm`` and ``report`` under
    ``community_study``.
    """
    output_location = resolve_output_location(spark, output_dir) / "community_study"
    topics = scope["hashtags"] = get_topic_names(
        [*get_topic_names(scope.get("hashtags", HASHTAGS)), baseline]
    )
    if not scope.get("stored_words"):
        Table(output_location / "words", ["topic"]).replace(
            read_topic_words(spark, data_dir, **scope)
        )
        scope["stored_words"] = (output_location / "words").uri

    proportions = Table(output_location / "word_shares").replace(
        topic_word_proportions(spark, data_dir, baseline=baseline, **scope)
    )
    Table(output_location / "divergence").replace(divergence(proportions))
    Table(output_location / "correlation_tests").replace(
        topic_correlation(spark, data_dir, baseline=baseline, **scope)
    )
    Table(output_location / "cloud_weights").replace(
        topic_word_cloud(spark, data_dir, **scope)
    )
    topic_dtm(spark, data_dir, output_location.uri, **scope)
    words = read_topic_words(spark, data_dir, **scope).withColumn(
        "word", letters("word")
    )
    return Table(output_location / "report").replace(
        compare_group_pairs(words, "topic", topics)
    )


def corpus_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    word_lists_dir: str | None = None,
    block_lines: int = SECTION_LINES,
) -> DataFrame:
    """Run the corpus pipeline from raw book lines to a per-book report.

    Reads ``stop_words`` and ``afinn`` from ``word_lists_dir``, which defaults to ``data_dir``. Writes ``tokens``,
    ``trajectories``, ``word_tf_idf``, ``bigram_counts`` and ``report`` under ``corpus_study``.
    """
    lists_dir = word_lists_dir or data_dir
    list_names = ("stop_words", "afinn")
    validate_inputs(spark, data_dir, "book_lines")
    validate_inputs(spark, lists_dir, *list_names)
    lists_fingerprint = fingerprint_inputs(spark, lists_dir, *list_names)
    fingerprint = fingerprint_inputs(
        spark,
        data_dir,
        "book_lines",
        word_lists=lists_fingerprint,
        block_lines=block_lines,
    )
    lines = read_input(spark, data_dir, "book_lines")
    stop_words, afinn = (read_input(spark, lists_dir, name) for name in list_names)
    output_location = resolve_output_location(spark, output_dir) / "corpus_study"

    tokens = Table(output_location / "tokens").ensure(
        lambda: tokenize(
            number_lines(lines).select("book", "linenumber", "chapter", "text")
        ),
        fingerprint,
    )
    trajectories = Table(output_location / "trajectories").ensure(
        lambda: _compute_trajectories(tokens, afinn, block_lines), fingerprint
    )
    weights = Table(output_location / "word_tf_idf").ensure(
        lambda: tf_idf(count_by(tokens, "book", "word"), "book", "word"), fingerprint
    )
    bigram_counts = Table(output_location / "bigram_counts").ensure(
        lambda: _count_bigrams(lines, stop_words), fingerprint
    )
    return Table(output_location / "report").ensure(
        lambda: _build_book_report(lines, trajectories, weights, bigram_counts),
        fingerprint,
    )


def _build_topic_report(topic_posts: DataFrame, word_counts: DataFrame) -> DataFrame:
    post_counts = topic_posts.groupBy("topic").agg(F.count("*").alias("posts"))
    vocabulary_stats = word_counts.groupBy("topic").agg(
        total("n").alias("tokens"),
        F.count("n").alias("words"),
        pearson(F.col("n"), F.col("baseline_n")).alias("r"),
    )
    return post_counts.join(vocabulary_stats, "topic", "left").fillna(
        0, ["tokens", "words"]
    )


def _compute_trajectories(
    tokens: DataFrame, afinn: DataFrame, block_lines: int
) -> DataFrame:
    by_section = tokens.join(afinn, "word").groupBy(
        "book", get_section_index("linenumber", block_lines).alias("index")
    )
    return by_section.agg(F.sum("value").alias("sentiment"))


def _count_bigrams(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    filtered_bigrams = drop_stop_words(
        ngrams_across_lines(lines, 2), stop_words, ["word1", "word2"]
    )
    return count_by(filtered_bigrams, "book", "word1", "word2")


def _build_book_report(
    lines: DataFrame,
    trajectories: DataFrame,
    weights: DataFrame,
    bigram_counts: DataFrame,
) -> DataFrame:
    report = lines.groupBy("book").agg(
        F.count("*").alias("lines"), F.count_if(is_heading("text")).alias("chapters")
    )
    top_word = F.min_by("word", F.struct(-round_score("tf_idf"), "word")).alias(
        "top_word"
    )
    for metrics in (
        weights.groupBy("book").agg(
            F.sum("n").alias("tokens"), F.count("*").alias("words"), top_word
        ),
        bigram_counts.groupBy("book").agg(F.sum("n").alias("clean_bigrams")),
        trajectories.groupBy("book").agg(F.sum("sentiment").alias("score")),
    ):
        report = report.join(metrics, "book", "left")
    return report.fillna(0).select(
        "book",
        "lines",
        "chapters",
        "tokens",
        "words",
        "clean_bigrams",
        "score",
        "top_word",
    )
