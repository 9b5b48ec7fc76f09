"""Hard negative mining: for each anchor-positive pair, find rows with a different label that score nearly as high.

Candidates are range-partitioned by label into *shards*, each indexed by a cover tree that is built once and
materialized. Anchors are hash-partitioned into *blocks*. A task searches one shard for one block (a *tile*), and the
top results are merged across shards. The search runs twice: for positives in the shards that contain the anchor's
label, and for negatives in all shards. Neither anchors nor candidates are collected to the driver, and a skewed label
simply spans more shards.
"""

import io
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.llm.batches import Batches
from lexiloom.llm.cover_tree import (
    HIGHEST,
    LOWEST,
    CoverTree,
    Points,
    ScoreWindowSearch,
    build_tree,
)
from lexiloom.llm.vectors import as_matrix, is_finite_vector, rebatch_by_rows
from lexiloom.operators.joins import join_lookup
from lexiloom.operators.ranking import get_top_k
from lexiloom.runtime.scratch import materialize, release

_MIN_ROWS_PER_SHARD = 2048
# Range partitioning samples its boundaries, so shard sizes vary. Target this fraction of capacity to leave headroom.
_SHARD_FILL_FACTOR = 0.8
_RESULT_COLUMNS = ("anchor_id", "window", "id", "score")


@dataclass(frozen=True)
class NegativeMiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and up to ``negatives`` negatives per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Each vector component x
    is quantised to floor(``scale`` * x), so scores are exact integers.

    The remaining settings do not affect the result. A cover tree holds at most ``shard_values`` vector components, an
    anchor block holds about ``block_values``, and nodes with at most ``leaf_size`` vectors are not split.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    shard_values: int = 1 << 21
    block_values: int = 1 << 20
    leaf_size: int = 128

    def __post_init__(self) -> None:
        sizes = (
            self.positives,
            self.negatives,
            self.scale,
            self.shard_values,
            self.block_values,
            self.leaf_size,
        )
        if not 0 <= self.min_percent <= self.max_percent <= 100 or min(sizes) < 1:
            raise ValueError(
                "the percentages must ascend from 0 to 100, and the other settings be positive"
            )


@dataclass(frozen=True)
class _ShardedIndex:
    trees: (
        DataFrame  # One row per tree: shard ID, distinct labels and the serialized tree
    )
    shards: int
    blocks: int
    width: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: NegativeMiningConfig = NegativeMiningConfig(),
) -> DataFrame:
    """Return triplets as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows are scored by inner product with the anchor and ordered by descending score, with ties broken by the smaller
    ``vec_id``. Positives are the top rows with the anchor's ``label``, excluding the anchor itself. Negatives are the
    top rows with a different label within a positive's score window, ranked from 1. The search is exact. A pair whose
    window is empty, as is usual when the positive scores below zero, produces no rows.

    Rows are skipped if their ID, label or ``embedding`` is null, if any component is null or non-finite, or if their
    quantised squared norm would reach 2 ** 62. Vectors may have any length; shorter ones are zero-padded. Rows are
    deduplicated by ID, keeping the greatest by label and vector. Empty input gives empty output. Other columns may
    have any name and are read only by ``is_anchor``.
    """
    points_df = materialize(_quantise_embeddings(embeddings, is_anchor, config.scale))
    index = _build_index(points_df, config)
    anchors_df = points_df.filter("anchor").select(
        F.col("id").alias("anchor_id"), "label", "vector"
    )
    positives_df = materialize(_find_positives(anchors_df, index, config))
    triplets_df = materialize(_find_negatives(anchors_df, positives_df, index, config))
    release(points_df, index.trees, positives_df)
    return triplets_df


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_vector(embedding)
    )
    quantised_df = valid_df.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.transform(embedding, lambda x: F.floor(scale * x)).alias("vector"),
        is_anchor.alias("anchor"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    by_id = quantised_df.filter(squared_norm < 2.0**62).groupBy("id")
    deduped_df = by_id.agg(
        F.max(F.struct("label", "vector")).alias("row"),
        F.some("anchor").alias("anchor"),
    )
    return deduped_df.select("id", "row.*", "anchor")


def _build_index(points_df: DataFrame, config: NegativeMiningConfig) -> _ShardedIndex:
    num_rows, num_anchors, width = points_df.agg(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))
    ).first()
    width = width or 1
    rows_per_tree = max(config.shard_values // width, 1)
    min_parallelism = min(
        points_df.sparkSession.sparkContext.defaultParallelism,
        num_rows // _MIN_ROWS_PER_SHARD,
    )
    target_shards = max(
        math.ceil(num_rows / rows_per_tree / _SHARD_FILL_FACTOR), min_parallelism, 1
    )
    sharded_df = (
        points_df.drop("anchor")
        .repartitionByRange(target_shards, "label", "id")
        .withColumn("shard", F.spark_partition_id())
    )
    schema = f"shard int, labels array<{points_df.schema['label'].dataType.simpleString()}>, packed binary"
    builder = partial(
        _build_trees, rows=rows_per_tree, width=width, leaf_size=config.leaf_size
    )
    trees_df = materialize(sharded_df.mapInArrow(builder, schema))
    num_shards = (trees_df.agg(F.max("shard")).first()[0] or 0) + 1
    return _ShardedIndex(
        trees_df,
        num_shards,
        max(math.ceil(num_anchors * width / config.block_values), 1),
        width,
    )


def _find_positives(
    anchors_df: DataFrame, index: _ShardedIndex, config: NegativeMiningConfig
) -> DataFrame:
    """Return each anchor's top same-label rows as ``positives``, an array of ``id`` and ``score`` in rank order."""
    shard_labels_df = index.trees.select("shard", F.explode("labels").alias("label"))
    shard_ranges_df = shard_labels_df.groupBy("label").agg(
        F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard")
    )
    queries_df = join_lookup(anchors_df, shard_ranges_df, ["label"]).withColumns(
        {"low": F.lit([LOWEST]), "high": F.lit([HIGHEST])}
    )
    matches_df = _search_index(queries_df, index, config.positives, same_label=True)
    ranked_matches = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    return matches_df.groupBy("anchor_id").agg(ranked_matches.alias("positives"))


def _find_negatives(
    anchors_df: DataFrame,
    positives_df: DataFrame,
    index: _ShardedIndex,
    config: NegativeMiningConfig,
) -> DataFrame:
    def percent_of(score: Column, percent: int) -> Column:
        return score.cast("decimal(19, 0)") * percent / 100

    search_bounds = {
        "low": F.transform(
            "positives.score",
            lambda score: F.ceil(percent_of(score, config.min_percent)).cast("long"),
        ),
        "high": F.transform(
            "positives.score",
            lambda score: F.floor(percent_of(score, config.max_percent)).cast("long"),
        ),
        "first_shard": F.lit(0),
        "last_shard": F.lit(index.shards - 1),
    }
    queries_df = anchors_df.join(positives_df, "anchor_id").withColumns(search_bounds)
    positive = F.get("positives", F.col("window").cast("int"))
    matches_df = _search_index(queries_df, index, config.negatives, same_label=False)
    return matches_df.join(positives_df, "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _search_index(
    queries_df: DataFrame, index: _ShardedIndex, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` matches (``id``, ``score``, ``rank``) per anchor and ``window`` across the anchor's shard range."""
    width = index.width

    def search_tile(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        matches = [
            _search_tree(trees[i:][:1], anchors, width, k, same_label)
            for i in range(len(trees))
            if anchors
        ]
        return pa.table(
            list(np.hstack([np.empty((len(_RESULT_COLUMNS), 0), np.int64), *matches])),
            _RESULT_COLUMNS,
        )

    shard_queries_df = queries_df.select(
        F.explode(F.sequence("first_shard", "last_shard")).alias("shard"),
        F.pmod(F.xxhash64("anchor_id"), F.lit(index.blocks)).cast("int").alias("block"),
        *("anchor_id", "label", "vector", "low", "high"),
    )
    replicated_trees_df = index.trees.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(index.blocks - 1)))
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = min(
        index.shards * index.blocks,
        int(queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tree_groups, anchor_groups = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (replicated_trees_df, shard_queries_df)
    )
    matches_df = tree_groups.cogroup(anchor_groups).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    return get_top_k(matches_df, k, [F.desc("score"), "id"], ["anchor_id", "window"])


def _build_trees(batches: Batches, rows: int, width: int, leaf_size: int) -> Batches:
    for block in rebatch_by_rows(batches, rows):
        # Sort by ID so that, among identical vectors, the search visits the smallest IDs first and prunes the rest cheaply.
        block = block.sort_by("id")
        labels = block["label"].combine_chunks().dictionary_encode()
        vectors = as_matrix(block["vector"], width)
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max())
        )
        buffer = io.BytesIO()
        np.savez(
            buffer,
            block["id"].to_numpy(),
            labels.indices.to_numpy(),
            downcast_vectors,
            *build_tree(vectors, leaf_size),
        )
        distinct_labels = pa.ListArray.from_arrays(
            [0, len(labels.dictionary)], labels.dictionary
        )
        yield pa.record_batch(
            {
                "shard": block["shard"][:1].chunk(0),
                "labels": distinct_labels,
                "packed": [buffer.getvalue()],
            }
        )


def _search_tree(
    tree_row: pa.Table, anchors: pa.Table, width: int, k: int, same_label: bool
) -> np.ndarray:
    """Search one serialized tree and return a matrix with one row for each of the ``_RESULT_COLUMNS``."""
    ids, labels, vectors, *nodes = np.load(
        io.BytesIO(tree_row["packed"][0].as_py())
    ).values()
    anchor_labels = (
        pc.index_in(anchors["label"], tree_row["labels"][0].values)
        .fill_null(-1)
        .to_numpy()
    )
    queries = Points(
        anchors["anchor_id"].to_numpy(),
        anchor_labels,
        as_matrix(anchors["vector"], width),
    )
    window_counts = pc.list_value_length(anchors["low"]).to_numpy()
    window_mask = np.arange(window_counts.max()) < window_counts[:, None]
    low = np.where(window_mask, as_matrix(anchors["low"], window_counts.max()), HIGHEST)
    high = np.where(
        window_mask, as_matrix(anchors["high"], window_counts.max()), LOWEST
    )
    search = ScoreWindowSearch(
        CoverTree(*nodes),
        Points(ids, labels, vectors),
        queries,
        low,
        high,
        k,
        same_label,
    )
    query_indices, *match_columns = search.run()
    return np.stack([queries.ids[query_indices], *match_columns])
