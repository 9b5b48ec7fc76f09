"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: with shingles sorted by ascending frequency, two similar sets must share a prefix
shingle. Each set is assigned to the *cells* (buckets) of its prefix shingles. A shingle's cell is keyed by the
smallest set id containing it, which keeps a cluster of near-duplicates in a few cells. Each cell is partitioned
into *tiles* of bounded size, and each tile is joined by ``skip_index``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.graphs.components import label_components, min_component_labels
from lexiloom.llm.batches import Batches, rebatch_by_bytes
from lexiloom.llm.shingles import shingle_sets
from lexiloom.llm.skip_index import SkipIndex, self_join
from lexiloom.operators.joins import join_lookup, union_tagged
from lexiloom.runtime.scratch import materialize, release

_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, tokens array<long>"


@dataclass(frozen=True)
class JaccardConfig:
    """Join settings: sets of ``words``-word shingles match at a Jaccard similarity of at least ``percent`` percent.

    ``block_sets`` and ``block_shingles`` limit the size of each block within a cell and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.block_sets, self.block_shingles) < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other settings positive"
            )


@dataclass(frozen=True)
class _JoinInputs:
    sizes: DataFrame  # doc_id, n_shingles: one row per input row
    members: DataFrame  # doc_id, representative: the smallest id with an identical shingle set
    sets: DataFrame  # set_id, representative, size, tokens
    cells: DataFrame  # cell, set_id, representative, size, opens, blocks, leader


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Blocks of a cell that are already known to be connected are not compared, so the cost of a large near-duplicate
    group scales with its size rather than its number of pairs.

    Texts may have any length; those that are null or have no words match nothing. Rows with a null id match nothing
    and get a null component. Rows that share an id form one vertex with the edges of all their texts. Empty input
    produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    inputs = _prepare_join_inputs(docs, config)
    duplicate_edges = inputs.members.filter(
        F.col("doc_id") != F.col("representative")
    ).toDF("src", "dst")
    intra_block_edges = _join_tiles(
        _build_single_block_tiles(inputs.cells), inputs.sets, config, spanning=True
    )
    labels = label_components(intra_block_edges.union(duplicate_edges)).toDF(
        "doc_id", "component_id"
    )

    multi_block_cells = inputs.cells.filter("blocks > 1")
    if not multi_block_cells.isEmpty():
        labels = materialize(labels)
        tiles = materialize(
            _build_block_pair_tiles(
                _mark_largest_component(multi_block_cells, labels), config
            )
        )
        if not tiles.isEmpty():
            cross_block_edges = _join_tiles(tiles, inputs.sets, config, spanning=True)
            labels = label_components(cross_block_edges.union(labels)).toDF(
                "doc_id", "component_id"
            )
    release(inputs.sets, inputs.cells)
    labelled = inputs.sizes.join(labels, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to those sets.

    The first DataFrame has ``left_id``, ``right_id`` and ``jaccard``, identifying each set by its smallest
    ``doc_id``. The second maps every ``doc_id`` that has words to that ``representative``.
    Edge cases are handled as in ``find_near_duplicate_groups``, which is much cheaper on large groups.
    """
    inputs = _prepare_join_inputs(docs, config)
    tiles = _build_block_pair_tiles(
        inputs.cells.withColumn("settled", F.lit(False)), config
    )
    pairs = _join_tiles(tiles, inputs.sets, config, spanning=False)
    id_cols = F.least("src", "dst").alias("left_id"), F.greatest("src", "dst").alias(
        "right_id"
    )
    return pairs.select(*id_cols, "jaccard").distinct(), inputs.members.distinct()


def _prepare_join_inputs(docs: DataFrame, config: JaccardConfig) -> _JoinInputs:
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Sample slightly more than the fraction of a set's shingles that can be missing from a similar set.
    sample_fraction = min(1.6 * (100 - config.percent) / 100 + 0.01, 1.0)
    sample_shingles = partial(
        _shingle_batches, width=config.words, share=sample_fraction
    )
    sampled_sets = materialize(texts.mapInArrow(sample_shingles, _SHINGLE_SET_SCHEMA))
    sizes = materialize(sampled_sets.drop("tokens"))
    valid_docs = sizes.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    representatives = valid_docs.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )

    candidates = texts.join(
        _filter_candidates(sampled_sets, representatives, config.percent),
        "doc_id",
        "left_semi",
    )
    full_sets = candidates.mapInArrow(
        partial(_shingle_batches, width=config.words, share=1.0), _SHINGLE_SET_SCHEMA
    )
    distinct_sets = full_sets.select(
        F.col("doc_id").alias("representative"), "size", "tokens"
    ).distinct()
    distinct_sets = materialize(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    release(sampled_sets)
    sets = materialize(_order_by_rarity(distinct_sets, config.percent))
    release(distinct_sets)
    members = join_lookup(valid_docs, representatives, ["digest"]).select(
        "doc_id", "representative"
    )
    sizes = sizes.select("doc_id", F.col("size").alias("n_shingles"))
    return _JoinInputs(sizes, members, sets, materialize(_build_cells(sets, config)))


def _filter_candidates(
    sampled_sets: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Return each representative's ``doc_id``, pruning those with too many unique shingles to match any other set.

    Counting one range of hash values across all documents is enough to prune most of a corpus. The remaining
    documents are joined on their full sets, so there are no false negatives.
    """
    by_token = sampled_sets.select(
        "doc_id", F.explode("tokens").alias("token")
    ).groupBy("token")
    unique = (
        by_token.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("own"))
        .filter("own = 1")
        .drop("token")
    )
    rep_ids = representatives.select(F.col("representative").alias("doc_id"))
    tagged = union_tagged(
        {"own": unique, "row": sampled_sets.select("doc_id", "size"), "first": rep_ids},
        "fact",
    )
    is_prunable = (F.count("size") == 1) & (
        100 * F.count("own") > (100 - percent) * F.max("size")
    )
    flagged = tagged.groupBy("doc_id").agg(
        (F.some(F.col("fact") == "first") & ~is_prunable).alias("wanted")
    )
    return flagged.filter("wanted").select("doc_id")


def _order_by_rarity(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Return each candidate set's shared ``tokens``, rarest first, and the cell keys of its prefix as ``homes``."""
    set_cols = ["set_id", "representative", "size"]
    postings = distinct_sets.select(*set_cols, F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("home")
    )
    # A set's postings are spread across partitions, so partial aggregation before the shuffle would save nothing.
    shared = join_lookup(
        postings, token_stats.filter("holders > 1"), ["token"], "inner"
    ).repartition("set_id")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "home", "token")))
    ordered = shared.groupBy(*set_cols).agg(rarest_first.alias("entries"))
    # Shingles unique to a set sort first, so they count towards the prefix length.
    prefix_len = F.size("entries") - F.ceil(F.col("size") * percent / 100) + 1
    cells = F.slice("entries.home", 1, prefix_len.cast("int"))
    return ordered.filter(prefix_len > 0).select(
        *set_cols, F.col("entries.token").alias("tokens"), cells.alias("homes")
    )


def _build_cells(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the sets in each cell that may contain a match, with the cell's ``blocks`` count and ``leader``.

    The ``leader`` is the cell's most typical set. ``opens`` is true if the cell occurs early enough in a set's
    prefix for it to be the smaller set of a pair whose first shared shingle belongs to that cell.
    """
    assignments = sets.drop("tokens").withColumn(
        "cell", F.explode(F.array_distinct("homes"))
    )
    min_overlap = F.ceil(F.col("size") * config.percent / 100)
    remaining = F.size("homes") - F.array_position("homes", F.col("cell")) + min_overlap
    in_index_prefix = remaining * (100 + config.percent) >= 2 * config.percent * F.col(
        "size"
    )
    assignments = assignments.withColumns(
        {"opens": in_index_prefix, "typical": remaining / F.col("size")}
    ).drop("homes")
    cell_stats = assignments.groupBy("cell").agg(
        ((F.count("*") > 1) & F.bool_or("opens")).alias("useful"),
        _block_count(F.col("size"), config).alias("blocks"),
        F.max_by("set_id", F.struct("typical", "size", "set_id")).alias("leader"),
    )
    return join_lookup(
        assignments.drop("typical"),
        cell_stats.filter("useful").drop("useful"),
        ["cell"],
        "inner",
    )


def _block_count(sizes: Column, config: JaccardConfig) -> Column:
    return F.ceil(
        F.greatest(
            F.count(sizes) / config.block_sets, F.sum(sizes) / config.block_shingles
        )
    )


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "set_id"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _build_single_block_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the cell's leader into each to connect most blocks in a single pass."""
    blocks = F.when(
        F.col("set_id") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(F.array(_block_id("blocks")))
    return cells.select(
        "set_id", "cell", F.explode(blocks).alias("row"), F.lit(0).alias("column")
    )


def _mark_largest_component(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark the sets in each cell's largest component as ``settled``, since more edges among them are redundant."""
    labelled = cells.join(
        labels.withColumnRenamed("doc_id", "representative"), "representative", "left"
    )
    labelled = labelled.withColumn(
        "component_id", F.coalesce("component_id", "representative")
    )
    counts = labelled.groupBy("cell", "component_id").count()
    largest = counts.groupBy("cell").agg(
        F.max_by("component_id", F.struct("count", "component_id")).alias("largest")
    )
    return join_lookup(labelled, largest, ["cell"]).withColumn(
        "settled", F.col("component_id") == F.col("largest")
    )


def _build_block_pair_tiles(cells: DataFrame, config: JaccardConfig) -> DataFrame:
    """Build tiles that pair every set not marked ``settled`` with every other set in its cell."""
    n_rows = _block_count(F.col("size"), config).alias("rows")
    row_counts = cells.filter("not settled").groupBy("cell").agg(n_rows)
    cells = join_lookup(cells, row_counts, ["cell"], "inner")
    by_row = cells.filter("not settled").select(
        "set_id", "cell", _block_id("rows"), F.explode(_all_block_ids("blocks"))
    )
    by_column = cells.select(
        "set_id", "cell", F.explode(_all_block_ids("rows")), _block_id("blocks")
    )
    return by_row.union(by_column).toDF("set_id", "cell", "row", "column").distinct()


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, config: JaccardConfig, spanning: bool
) -> DataFrame:
    """Self-join each tile and return the matching ``src``, ``dst`` pairs with their ``jaccard`` similarity.

    If ``spanning`` is true, return only enough edges to preserve the connected components, without ``jaccard``.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
        ids = tile["representative"].to_numpy()
        sizes = tile["size"].to_numpy()
        tokens = tile["tokens"].combine_chunks()
        index = SkipIndex(
            sizes,
            tokens.flatten().to_numpy(),
            tokens.value_lengths().to_numpy(),
            config.percent,
        )
        left, right, overlaps = _stack_join_results(self_join(index))
        if spanning:
            roots = min_component_labels(left, right, len(ids))
            non_roots = np.flatnonzero(roots != np.arange(len(ids)))
            return pa.table({"src": ids[non_roots], "dst": ids[roots[non_roots]]})
        union_sizes = sizes[left] + sizes[right] - overlaps
        return pa.table(
            {"src": ids[left], "dst": ids[right], "jaccard": overlaps / union_sizes}
        )

    by_tile = tiles.join(sets.drop("homes"), "set_id").groupBy("cell", "row", "column")
    # Materialize: chaining into another Python UDF would start a second worker per task, which retains its memory.
    return materialize(
        by_tile.applyInArrow(
            join_tile, "src long, dst long" + ("" if spanning else ", jaccard double")
        )
    )


def _stack_join_results(
    results: Iterator[tuple[int, np.ndarray, np.ndarray]],
) -> np.ndarray:
    arrays = [
        np.stack([np.full(len(matches), probe), matches, overlaps])
        for probe, matches, overlaps in results
    ]
    return np.hstack([np.empty((3, 0), np.int64), *arrays])


def _shingle_batches(batches: Batches, width: int, share: float) -> Batches:
    """Yield each text's shingle set ``size``, ``digest``, and ``tokens`` in the lowest ``share`` of the hash range."""
    max_hash = int(share * 2**64) - 2**63 - 1
    for batch in rebatch_by_bytes(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        sampled_hashes = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": list(map(len, sets)),
                "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets],
                "tokens": pa.array(sampled_hashes, pa.list_(pa.int64())),
            }
        )
