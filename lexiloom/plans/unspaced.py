"""Word segmentation for text without spaces: unspaced scripts and hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.functions.text import HASHTAG_PATTERN, hashtags_in
from lexiloom.functions.times import utc_midnight
from lexiloom.operators.segmentation import UNSPACED_RUN, split_texts, tokenize_unspaced
from lexiloom.operators.tokens import count_by, tokenize
from lexiloom.operators.topics import unique_posts
from lexiloom.operators.word_discovery import Discovery, discover_words
from lexiloom.plans.common import read_archive, read_post_words, read_posts
from lexiloom.runtime.scratch import materialize, resolve_output_location
from lexiloom.sources.inputs import read_stored_table
from lexiloom.sources.tables import Table

# Matches the parts of a post that are not body text: URLs, mentions and hashtags.
_MARKUP = rf"(?i:https?)://\S+|@\w+|{HASHTAG_PATTERN}"


def learn_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    until: str | None = None,
    longest_run: int | None = None,
) -> DataFrame:
    """Write each word and its count ``n`` to ``vocabulary``, using only posts before the date ``until`` if given.

    In an unspaced script, a run of letters can be a single word (as in a hashtag or a list) or a whole clause. Runs
    longer than ``longest_run`` characters are treated as clauses and filtered out.
    """
    tokens = read_post_words(spark, data_dir)
    counts = count_by(
        tokens.filter(F.col("created") < utc_midnight(until)) if until else tokens,
        "word",
    )
    if longest_run is not None:
        counts = counts.filter(
            (F.length("word") <= longest_run) | ~F.col("word").rlike(UNSPACED_RUN)
        )
    return Table(resolve_output_location(spark, output_dir) / "vocabulary").replace(
        counts
    )


def discover_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    longest_word: int = Discovery.longest_word,
    min_count: int = Discovery.min_count,
    min_cohesion: float = Discovery.min_cohesion,
    min_entropy: float = Discovery.min_entropy,
) -> DataFrame:
    """Discover words in unspaced scripts from whole clauses in the posts, and write them to ``vocabulary``.

    Requires neither a dictionary nor standalone occurrences of the words. See ``Discovery`` for the thresholds. The
    output table can be passed to ``segment_words`` as ``stored_vocabulary``.
    """
    posts = unique_posts(
        read_archive(spark, data_dir).filter(F.col("text").rlike(UNSPACED_RUN))
    )
    runs = posts.select(
        F.explode(F.regexp_extract_all("text", F.lit(UNSPACED_RUN), 0)).alias("text")
    )
    vocabulary = discover_words(
        runs, Discovery(longest_word, min_count, min_cohesion, min_entropy)
    )
    return Table(resolve_output_location(spark, output_dir) / "vocabulary").replace(
        vocabulary
    )


def segment_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    longest_run: int = 4,
    stored_vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize posts into one word per row, segmenting unspaced scripts and leaving other words unchanged.

    ``stored_vocabulary`` is the path to a ``vocabulary`` table, or to any Parquet files with ``word`` and ``n``
    columns. If omitted, ``learn_vocabulary`` first builds and writes one from the posts, using ``longest_run``.
    """
    if stored_vocabulary:
        vocabulary = read_stored_table(
            spark, stored_vocabulary, "word string, n bigint"
        )
    else:
        vocabulary = learn_vocabulary(
            spark, data_dir, output_dir, longest_run=longest_run
        )
    return tokenize_unspaced(
        read_posts(spark, data_dir).select("id", "text"), vocabulary
    )


def split_hashtags(
    spark: SparkSession, data_dir: str, *, shortest_word: int = 2
) -> DataFrame:
    """Segment each hashtag into words, so that #plantbased can be counted as 'plant' and 'based'.

    Word frequencies come from the post text, excluding URLs, mentions and hashtags. Numbers are separate tokens, and
    underscores are delimiters. A run of letters is left unsplit if its most likely segmentation has a segment shorter
    than ``shortest_word`` characters, as happens with out-of-vocabulary names. Returns each ``hashtag`` with its
    ``posts`` count and its ``words`` in reading order.
    """
    posts = read_posts(spark, data_dir).select("text")
    vocabulary = count_by(
        tokenize(posts.withColumn("text", F.regexp_replace("text", _MARKUP, " "))),
        "word",
    )
    hashtags = count_by(
        posts.select(F.explode(hashtags_in("text")).alias("hashtag")), "hashtag"
    )
    runs = F.posexplode_outer(
        F.regexp_extract_all("hashtag", F.lit(r"\p{L}+|\p{N}+"), 0)
    ).alias("place", "run")
    hashtag_runs = hashtags.select("*", runs).withColumn(
        "text", F.regexp_substr("run", F.lit(r"\p{L}+"))
    )
    segmented = split_texts(materialize(hashtag_runs), vocabulary)
    is_valid_split = F.forall(
        "pieces", lambda segment: F.length(segment) >= shortest_word
    )
    indexed_words = F.struct(
        "place",
        F.when(is_valid_split, F.col("pieces"))
        .otherwise(F.array("run"))
        .alias("words"),
    )
    ordered_words = F.array_compact(
        F.flatten(F.sort_array(F.collect_list(indexed_words))["words"])
    )
    return segmented.groupBy("hashtag", F.col("n").alias("posts")).agg(
        ordered_words.alias("words")
    )
