"""Lexicon-based sentiment analysis.

Lexicons are either scored (``word``, ``value``) or labelled (``word``, ``sentiment``); duplicate labels for a
word have no effect. Both kinds are converted to *weights*: one row per word and one numeric column for each
measure to sum. Spark broadcasts a lexicon if it is small enough, so tokenization and matching run in the same
stage and only partial sums are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiloom.functions.arrays import sliding_ngrams
from lexiloom.functions.numeric import round_score, total
from lexiloom.functions.text import words
from lexiloom.operators.joins import union_tagged, with_group_aggregates
from lexiloom.operators.ranking import get_top_k, get_top_k_with_ties
from lexiloom.operators.tokens import count_by

# The labels of the polarity and emotion lexicons.
POLARITIES = ("negative", "positive")
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
)

# Words that negate the sentiment of the next word.
NEGATORS = ("no", "never", "without", "not")

# Display names of the three lexicons in reports.
AFINN, BING, NRC = "AFINN", "Bing et al.", "NRC"

_POLARITY_MEASURES = ("matched", "positive", "negative", "sentiment")


def label_weights(lexicon: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build weights with an indicator column for each of ``labels``: 1 if the word has that label, else 0."""
    flags = [
        F.max((F.col("sentiment") == label).cast("int")).alias(label)
        for label in labels
    ]
    return lexicon.filter(F.col("sentiment").isin(*labels)).groupBy("word").agg(*flags)


def polarity_weights(lexicon: DataFrame) -> DataFrame:
    """Build the weights ``matched``, ``positive``, ``negative`` and ``sentiment`` from either kind of lexicon.

    ``sentiment`` is the value of a scored word, or positive minus negative for a labelled word.
    """
    if "value" in lexicon.columns:
        value = F.col("value")
        flags = {
            "positive": (value > 0).cast("int"),
            "negative": (value < 0).cast("int"),
        }
        weights = lexicon.withColumns({**flags, "sentiment": value})
    else:
        net_sentiment = F.col("positive") - F.col("negative")
        weights = label_weights(lexicon, POLARITIES).withColumn(
            "sentiment", net_sentiment
        )
    return weights.withColumn("matched", F.lit(1)).select("word", *_POLARITY_MEASURES)


def score_groups(rows: DataFrame, weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``texts`` and ``tokens`` in each group, and sum every weight over the group's words.

    Runs in a single pass and supports streaming. Groups with no matches or no words are kept, with sums of 0.
    """
    measures = [name for name in weights.columns if name != "word"]
    tokenized = rows.select(*keys, words("text").alias("_words")).withColumn(
        "_length", F.size("_words")
    )
    tokens = tokenized.select(
        *keys, "_length", F.posexplode_outer("_words").alias("_offset", "_word")
    )
    is_first_token = F.coalesce("_offset", F.lit(0)) == 0
    relevant_tokens = tokens.join(
        weights, F.col("_word") == F.col("word"), "left"
    ).filter(is_first_token | F.col("word").isNotNull())
    return relevant_tokens.groupBy(*keys).agg(
        F.count_if(is_first_token).alias("texts"),
        total(F.when(is_first_token, F.col("_length"))).alias("tokens"),
        *[total(name).alias(name) for name in measures],
    )


def score_by_method(
    rows: DataFrame, lexicons: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Score groups with the ``polarity_weights`` of several lexicons in one pass, one row per group and ``method``."""
    column_names = {
        method: {measure: f"{measure}_{index}" for measure in _POLARITY_MEASURES}
        for index, method in enumerate(lexicons)
    }
    long_weights = union_tagged(
        {method: polarity_weights(lexicon) for method, lexicon in lexicons.items()},
        "method",
    )
    wide_weights = long_weights.groupBy("word").agg(
        *[
            F.max(F.when(F.col("method") == method, F.col(measure))).alias(name)
            for method in lexicons
            for measure, name in column_names[method].items()
        ]
    )

    def build_method_struct(method: str) -> Column:
        sums = [
            F.col(name).alias(measure) for measure, name in column_names[method].items()
        ]
        return F.struct(F.lit(method).alias("method"), *sums)

    scored = score_groups(rows, wide_weights, keys)
    return scored.select(
        *keys, "texts", "tokens", F.inline(F.array(*map(build_method_struct, lexicons)))
    )


def score_with_negation(
    rows: DataFrame,
    scored_lexicon: DataFrame,
    keys: Sequence[str],
    negators: Sequence[str] = NEGATORS,
) -> DataFrame:
    """Compute ``tokens``, ``matched``, ``negated``, ``score`` and ``adjusted_score`` for each group of texts.

    A match is negated if the previous word in the same text is a negator; ``adjusted_score`` flips its sign.
    """
    padded = rows.select(
        *keys, F.concat(F.array(F.lit("")), words("text")).alias("_words")
    )
    bigrams = padded.select(*keys, F.inline_outer(sliding_ngrams("_words", 2)))
    value = F.col("value")
    is_negated = F.col("word1").isin(*negators)
    return (
        bigrams.join(scored_lexicon, F.col("word2") == F.col("word"), "left")
        .groupBy(*keys)
        .agg(
            F.count("word2").alias("tokens"),
            F.count(value).alias("matched"),
            F.count(F.when(is_negated, value)).alias("negated"),
            total(value).alias("score"),
            total(F.when(is_negated, -value).otherwise(value)).alias("adjusted_score"),
        )
    )


def count_matches(
    tokens: DataFrame, lexicon: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the matched lexicon entries with their count ``n``. A word is counted in full under each label."""
    return count_by(tokens.join(lexicon.distinct(), "word"), *per, *lexicon.columns)


def count_negated(
    bigrams: DataFrame,
    scored_lexicon: DataFrame,
    negators: Sequence[str] = NEGATORS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count the bigrams in which a negator precedes a scored word, and include that word's ``value``."""
    negations = bigrams.filter(F.col("word1").isin(*negators))
    scored = negations.join(scored_lexicon.withColumnRenamed("word", "word2"), "word2")
    return count_by(scored, *per, "word1", "word2", "value")


def leading_words(matches: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` words per sentiment from ``count_matches``, including ties, with their chart ``level``."""
    # Group size is bounded by the size of the lexicon.
    top_words = get_top_k_with_ties(
        matches, k, F.col("n"), [*per, "sentiment"], small_groups=True
    )
    level = F.dense_rank().over(Window.partitionBy(*per).orderBy("n", "word"))
    return top_words.select(*per, "sentiment", "word", "n", level.alias("level"))


def rank_sentiment_words(matches: DataFrame, k: int, per: Sequence[str]) -> DataFrame:
    """Add a ``rank`` per sentiment to all ``count_matches`` rows. Only the ``leading_words`` get a ``level``."""
    # Group size is bounded by the size of the lexicon.
    ranked = matches.withColumn(
        "rank",
        F.rank().over(Window.partitionBy(*per, "sentiment").orderBy(F.desc("n"))),
    )
    is_top_k = F.col("rank") <= k
    level = F.when(
        is_top_k,
        F.dense_rank().over(Window.partitionBy(*per, is_top_k).orderBy("n", "word")),
    )
    return ranked.select(*per, "sentiment", "word", "n", "rank", level.alias("level"))


def get_top_contributions(
    counts: DataFrame, k: int, word: str, per: Sequence[str]
) -> DataFrame:
    """Add ``contribution``, n times value, and keep the top ``k`` rows of each group by absolute contribution."""
    weighted = counts.withColumn("contribution", F.col("n") * F.col("value"))
    return get_top_k(
        weighted, k, [F.abs("contribution").desc(), F.desc("n"), word], per
    )


def get_distinctive_words(
    matches: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``k`` most sentiment-specific words from ``count_matches``, for a comparison cloud.

    A word's rate in a sentiment is its share of that sentiment's matches. Each word is assigned to the sentiment
    where its rate most exceeds its mean rate over all sentiments, and that difference is its ``weight``.
    """
    # Both lists collected here have at most one entry per label of the lexicon.
    totals = matches.groupBy(*per, "sentiment").agg(F.sum("n").alias("total"))
    counts = F.map_from_entries(F.collect_list(F.struct("sentiment", "n")))
    by_word = matches.groupBy(*per, "word").agg(counts.alias("n"))
    by_word = with_group_aggregates(
        by_word, totals, per, totals=F.collect_list(F.struct("sentiment", "total"))
    )
    word_sentiments = by_word.select(*per, "word", "n", F.inline("totals"))
    rate = F.coalesce(F.try_element_at("n", "sentiment"), F.lit(0)) / F.col("total")
    deviation = rate - F.avg(rate).over(Window.partitionBy(*per, "word"))
    deviations = word_sentiments.select(
        *per, "word", "sentiment", deviation.alias("weight")
    )
    max_deviations = get_top_k(
        deviations, 1, [round_score("weight").desc(), "sentiment"], [*per, "word"]
    ).drop("rank")
    return get_top_k(max_deviations, k, [round_score("weight").desc(), "word"], per)
