"""Topic model for short documents, in which each theme is a word distribution in a mixture.

Training assumes one theme per document, which suits posts (Yin and Wang, "A Dirichlet Multinomial Mixture
Model-based Approach for Short Text Clustering", 2014). Each pass re-estimates every document's responsibilities from
the expected counts of all other documents. Documents stay in their blocks; only per-word sums are shuffled.

The model is a DataFrame, so it scales to any vocabulary size. It has one row per ``word``, whose ``p`` array holds
the word's probability in each theme, and one row with a null word that holds each theme's proportion of all tokens.
"""

import sys
from functools import partial
from itertools import count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import total
from lexiloom.models.blocks import (
    Block,
    WordBlocks,
    apply_model,
    as_lists,
    document_sums,
)
from lexiloom.operators.ranking import get_top_k
from lexiloom.runtime.scratch import materialize_with_metrics, release

# Training has converged when a pass reassigns at most this fraction of the tokens to other themes.
TOLERANCE = 0.01

# Pseudocount added to every word in every theme.
_SMOOTHING = 0.1
# Simultaneous updates can oscillate indefinitely, so they are damped by a rate that decays after the initial passes.
_RATE, _STEADY_PASSES = 0.8, 15
_INFERENCE_ITERATIONS = 3

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_theme_model(
    counts: DataFrame,
    document_col: str,
    k: int,
    seed: int = 0,
    deduplicate: bool = True,
) -> DataFrame:
    """Fit ``k`` themes to the word counts ``n``, training on all documents and words until convergence.

    With ``deduplicate``, documents with identical counts are treated as one example; otherwise a heavily reposted
    text would form a theme of its own.
    """
    bags = (
        counts.groupBy(document_col)
        .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("bag"))
        .select("bag")
    )
    bags = bags.distinct() if deduplicate else bags
    indexed = bags.withColumn("example", F.monotonically_increasing_id())
    bags, metrics = materialize_with_metrics(indexed, cells=total(F.size("bag")))
    # Initialise each document's theme from the MinHash of its words, so themes start out distinct at any corpus size.
    initial_theme = F.pmod(
        F.array_min(
            F.transform("bag.word", lambda word: F.xxhash64(word, F.lit(seed)))
        ),
        F.lit(k),
    )
    cells = bags.withColumn("first", initial_theme).select(
        "example", "first", F.inline("bag")
    )
    blocks = WordBlocks(cells, "example", metrics.cells)

    blocks.update(partial(_initialize_block, k=k))
    for step in count(1):
        vocab_size, reassigned, *sizes = sum(
            blocks.summaries(_compute_block_stats), np.zeros(k + 2)
        )
        smoothed_sizes = np.array(sizes) + _SMOOTHING * max(vocab_size, 1)
        if reassigned <= TOLERANCE * sum(sizes):
            break
        rate = _RATE * min(_STEADY_PASSES / step, 1)
        blocks.exchange(
            attrgetter("chances"),
            partial(_update_responsibilities, sizes=smoothed_sizes, rate=rate),
        )

    def compute_word_probabilities(block: Block) -> dict:
        p = (block.expected[:, block.owned] + _SMOOTHING) / smoothed_sizes[:, None]
        return {"word": block.words.filter(block.owned), "p": as_lists(p)}

    blocks.exchange(
        attrgetter("chances"), lambda block, expected: {"expected": expected}
    )
    model = blocks.table(compute_word_probabilities, "word string, p array<double>")
    blocks.release()
    release(bags)

    overall = counts.sparkSession.range(1).select(
        F.lit(None), F.lit((smoothed_sizes / smoothed_sizes.sum()).tolist())
    )
    return model.union(overall)


def infer_theme_distributions(
    model: DataFrame, counts: DataFrame, document_col: str
) -> DataFrame:
    """Return each document's ``weight`` for every ``theme``: the fraction of its tokens attributed to that theme.

    ``evidence`` is the number of in-vocabulary tokens. Documents with none get a uniform distribution.
    """
    infer = partial(_infer_block_distributions, k=len(model.first()["p"]))
    distributions = apply_model(
        model.dropna(),
        counts,
        document_col,
        infer,
        "weights array<double>, evidence bigint",
    )
    return distributions.select(
        document_col, F.posexplode("weights").alias("theme", "weight"), "evidence"
    )


def get_top_theme_words(model: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``theme``, ``rank``, ``word`` and ``weight`` for each theme's most probable and distinctive words."""
    mean_probability = F.aggregate("p", F.lit(0.0), lambda acc, p: acc + p) / F.size(
        "p"
    )
    cells = model.dropna().withColumn("usual", mean_probability)
    cells = cells.select("word", "usual", F.posexplode("p").alias("theme", "weight"))
    score = F.col("weight") * F.log(F.col("weight") / F.col("usual"))
    return get_top_k(cells, top_n, [score.desc(), "word"], ["theme"]).select(
        "theme", "rank", "word", "weight"
    )


def with_theme_labels(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``leading_words`` column with the top words of each ``theme`` as a space-separated string."""
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    labels = (
        get_top_theme_words(model)
        .groupBy("theme")
        .agg(F.concat_ws(" ", ranked_words).alias("leading_words"))
    )
    # Safe to broadcast: there is only one row per theme.
    return rows.join(F.broadcast(labels), "theme", "left").select(
        *rows.columns, "leading_words"
    )


def _initialize_block(block: Block, k: int) -> dict:
    one_hot = block.documents["first"].to_numpy() == np.arange(k)[:, None]
    return {"chances": one_hot.astype(float), "moved": block.value.sum()}


def _compute_block_stats(block: Block) -> np.ndarray:
    """Return the block's contribution to the vocabulary size, the tokens last reassigned, and each theme's size."""
    sizes = (block.chances * document_sums(block, block.value)).sum(axis=1)
    return np.array([block.owned.sum(), block.moved, *sizes])


def _update_responsibilities(
    block: Block, expected: np.ndarray, sizes: np.ndarray, rate: float
) -> dict:
    """Update each example's responsibilities towards their leave-one-out estimate, with step size ``rate``."""
    n = block.value
    length = document_sums(block, block.value)
    log_likelihoods = np.empty_like(block.chances)
    for theme, old in enumerate(block.chances):
        # Sum the log of the theme's expected count for each token, excluding the example's own contribution.
        log_counts = document_sums(
            block,
            n * np.log(expected[theme][block.column] - n * old[block.row] + _SMOOTHING),
        )
        log_likelihoods[theme] = log_counts - length * np.log(
            sizes[theme] - length * old
        )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    deltas = rate * (likelihoods / likelihoods.sum(axis=0) - block.chances)
    return {
        "chances": block.chances + deltas,
        "moved": (length * np.abs(deltas)).sum() / 2,
    }


def _infer_block_distributions(block: Block, model: pa.Table, k: int) -> pa.Table:
    """Return the block's documents with ``weights`` and ``evidence``, inferred from the word probabilities ``p``."""
    indices = (
        pc.index_in(block.words, model["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()[block.column]
    )
    row = block.row[indices >= 0]
    n = block.value[indices >= 0]
    n_docs = len(block.documents)
    p, indices = (
        pc.list_flatten(model["p"]).to_numpy().reshape(-1, k).T.copy(),
        indices[indices >= 0],
    )
    theme_counts, evidence = np.ones((k, n_docs)), np.bincount(row, n, n_docs)
    for _ in range(_INFERENCE_ITERATIONS):
        norm = sum(probs[indices] * mix[row] for probs, mix in zip(p, theme_counts))
        theme_counts = [
            np.bincount(row, n * (probs[indices] * mix[row] / norm), n_docs)
            for probs, mix in zip(p, theme_counts)
        ]
    weights = np.divide(
        theme_counts, evidence, out=np.full((k, n_docs), 1 / k), where=evidence > 0
    )
    distributions = block.documents.append_column("weights", as_lists(weights))
    return distributions.append_column("evidence", pa.array(evidence.astype(np.int64)))
