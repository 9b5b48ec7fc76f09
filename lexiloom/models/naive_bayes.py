"""Multinomial naive Bayes with add-one smoothing.

The model is a DataFrame rather than an in-memory object, so it scales to any vocabulary size and can be saved
with a regular write. It has one row per ``word``, whose ``log_p`` struct holds log P(word | label) for every
label, and one row with a null word that holds the log priors.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import round_score, total
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.operators.tokens import count_by
from lexiloom.runtime.scratch import materialize


def train(
    examples: DataFrame, tokens: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Estimate priors from ``examples`` (one row each) and likelihoods from ``tokens`` (one row per occurrence)."""
    labels = sorted(labels)
    observations = tokens.select(label_col, "word").union(
        examples.select(label_col, F.lit(None))
    )
    per_label = F.array(*[F.count_if(F.col(label_col) == name) for name in labels])
    counts = materialize(observations.groupBy("word").agg(per_label.alias("n")))

    is_word = F.col("word").isNotNull()
    label_counts = [F.col("n")[i] for i in range(len(labels))]
    totals = F.struct(
        F.sum(F.when(~is_word, reduce(operator.add, label_counts))).alias("examples"),
        F.array(
            *[F.sum(F.when(is_word, label_count + 1)) for label_count in label_counts]
        ).alias("smoothed"),
    )

    def log_p(index: int) -> Column:
        likelihood = (label_counts[index] + 1) / F.col("totals.smoothed")[index]
        return F.log(
            F.when(is_word, likelihood).otherwise(
                label_counts[index] / F.col("totals.examples")
            )
        )

    return with_group_aggregates(counts, counts, [], totals=totals).select(
        "word",
        F.struct(*[log_p(i).alias(name) for i, name in enumerate(labels)]).alias(
            "log_p"
        ),
    )


def predict(model: DataFrame, tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``predicted`` label, its posterior ``probability`` and the ``evidence`` for each group of tokens.

    ``evidence`` is the number of in-vocabulary tokens. Unknown and null tokens do not affect the score, but keep their
    group in the result. Ties resolve to the first label. A model trained on no examples returns no rows.
    """
    prior_row = model.filter(F.col("word").isNull()).first()
    labels = model.schema["log_p"].dataType.names
    priors = dict(zip(labels, prior_row["log_p"] if prior_row else [0.0] * len(labels)))
    labels = [name for name in labels if priors[name] is not None]

    counts = count_by(tokens if prior_row else tokens.limit(0), *keys, "word")
    joined = join_lookup(counts, model.filter(F.col("word").isNotNull()), ["word"])
    scores = joined.groupBy(*keys).agg(
        total(F.when(F.col("log_p").isNotNull(), F.col("n"))).alias("evidence"),
        F.array(
            *[
                priors[name] + total(F.col("n") * F.col("log_p")[name])
                for name in labels
            ]
        ).alias("scores"),
    )
    exp_scores = [
        F.exp(F.col("scores")[i] - F.array_max("scores")) for i in range(len(labels))
    ]
    posteriors = scores.withColumn(
        "posteriors",
        F.array(*[x / reduce(operator.add, exp_scores) for x in exp_scores]),
    )
    rounded = F.transform("posteriors", lambda posterior: round_score(posterior))
    best_position = F.array_position(rounded, F.array_max(rounded)).cast("int")
    return posteriors.select(
        *keys,
        F.element_at(F.lit(labels), best_position).alias("predicted"),
        F.element_at("posteriors", best_position).alias("probability"),
        "evidence",
    )
