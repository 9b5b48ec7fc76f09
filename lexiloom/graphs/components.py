"""Connected components.

Edges are rewritten to point from a ``node`` to a smaller ``parent`` until every component is a star rooted at
its smallest name. The two alternating steps follow Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with the first applied to a large chunk of edges at a time, which saves most of the iterations.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.graphs.vertices import vertices
from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.scratch import materialize, release

MAX_EDGES_IN_MEMORY = 500_000

Batches = Iterator[pa.RecordBatch]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, per: Sequence[str] = (), chunk: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each vertex's ``name``, its ``component`` (the smallest name in it) and the component's ``size``."""
    labels = label_components(edges, per, chunk)
    with_size = with_group_aggregates(
        labels, labels, [*per, "component"], size=F.count("*")
    )
    return with_size.select(*per, "name", "component", "size")


def label_components(
    edges: DataFrame, per: Sequence[str] = (), chunk: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each vertex's ``name`` and ``component``, the smallest name reachable via the ``src``, ``dst`` edges.

    Edges are treated as undirected, and each ``per`` group is a separate graph. A task holds about ``chunk`` edges
    in memory at a time, and converged components are excluded from later iterations.
    """
    oriented = edges.select(
        *per,
        F.greatest("src", "dst").alias("node"),
        F.least("src", "dst").alias("parent"),
    )
    # Co-locate each group's edges so that graphs fitting in one chunk converge in one step; Spark splits larger groups.
    active = _contract_to_stars(
        oriented.hint("rebalance", *per) if per else oriented, per, chunk
    )
    converged = []
    while (num_active := active.count()) > chunk:
        unconverged = materialize(_find_unconverged_stars(active, per))
        converged.append(
            materialize(join_lookup(active, unconverged, [*per, "parent"], "left_anti"))
        )
        # Each node now has at most one edge per chunk, so there are no hot keys.
        shortened = _shortcut_to_grandparents(
            join_lookup(active, unconverged, [*per, "parent"], "left_semi"), per
        )
        stale = active
        active = _contract_to_stars(shortened.repartition(*per, "node"), per, chunk)
        release(stale, unconverged)
    if num_active:
        # The remaining edges fit in one chunk, so a final single-partition step converges.
        stale = active
        active = _contract_to_stars(active.coalesce(1), per, chunk)
        release(stale)

    stars = reduce(DataFrame.unionByName, converged, active).toDF(*per, "src", "dst")
    return vertices(
        stars.withColumn("component", F.col("dst")), [*per, "component"]
    ).select(*per, "name", "component")


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each id in ``range(num_vertices)`` with the smallest id connected to it by the given edges."""
    roots = np.arange(num_vertices)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(edges: DataFrame, per: Sequence[str], chunk: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that have the same connectivity."""
    sorted_edges = edges.sortWithinPartitions(*per, "node")
    return materialize(
        sorted_edges.mapInArrow(
            partial(_build_stars_by_chunk, per=list(per), chunk=chunk), edges.schema
        )
    )


def _shortcut_to_grandparents(edges: DataFrame, per: Sequence[str]) -> DataFrame:
    min_parents = (
        edges.groupBy(*per, "node")
        .agg(F.min("parent"))
        .toDF(*per, "parent", "grandparent")
    )
    joined = join_lookup(edges, min_parents, [*per, "parent"])
    return joined.select(
        *per, "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _find_unconverged_stars(edges: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the ``parent`` of each star containing a vertex that has a parent and also appears in another edge."""
    endpoints = edges.select(
        *per, "parent", F.explode(F.array("node", "parent")).alias("name")
    )
    stats = endpoints.groupBy(*per, "name").agg(
        F.min("parent").alias("smallest"), F.count("*").alias("links")
    )
    unconverged = stats.filter(
        (F.col("smallest") < F.col("name")) & (F.col("links") > 1)
    ).select(*per, "name")
    return (
        join_lookup(endpoints, unconverged, [*per, "name"], "left_semi")
        .select(*per, "parent")
        .distinct()
    )


def _build_stars_by_chunk(batches: Batches, per: list[str], chunk: int) -> Batches:
    buffer, num_rows = [], 0
    for batch_slice in (
        batch.slice(start, chunk)
        for batch in batches
        for start in range(0, len(batch), chunk)
    ):
        if num_rows >= chunk:
            stars = _build_stars(pa.Table.from_batches(buffer), per)
            # The last node may have more edges in the next chunk, so carry its new edge over.
            is_last_node = pc.equal(stars["node"], buffer[-1]["node"][-1])
            yield from stars.filter(pc.invert(is_last_node)).to_batches()
            buffer = stars.filter(is_last_node).to_batches()
            num_rows = 0
        buffer.append(batch_slice)
        num_rows += len(batch_slice)
    if buffer:
        yield from _build_stars(pa.Table.from_batches(buffer), per).to_batches()


def _build_stars(edges: pa.Table, per: list[str]) -> pa.Table:
    names = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    codes = _dense_rank(names)
    for column in per:
        codes = _dense_rank(
            pa.chunked_array([np.tile(_dense_rank(edges[column]), 2) << 32 | codes])
        )
    _, first_index, vertex_ids = np.unique(
        codes, return_index=True, return_inverse=True
    )
    roots = min_component_labels(*np.split(vertex_ids, 2), len(first_index))
    # A root only needs a self-loop if it is the sole vertex in its component.
    needs_edge = (roots != np.arange(len(roots))) | (np.bincount(roots)[roots] == 1)
    group_columns = [
        edges[column].take(first_index[needs_edge] % len(edges)) for column in per
    ]
    star_columns = [
        *group_columns,
        names.take(first_index[needs_edge]),
        names.take(first_index[roots[needs_edge]]),
    ]
    return pa.table(star_columns, schema=edges.schema)


def _dense_rank(values: pa.ChunkedArray) -> np.ndarray:
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
