"""Community detection by greedy modularity maximization, with multiple merges per iteration.

Each community selects the neighbour with the highest modularity gain, and the lower-degree community (``guest``)
merges into the higher-degree one (``host``). Merges follow edges, so communities stay connected. Every iteration
increases modularity, and the algorithm stops when no pairwise merge would increase it further.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiloom.operators.joins import join_lookup, with_group_aggregates
from lexiloom.runtime.scratch import materialize, release

# In a chain of edges with increasing weights, only the last edge can merge. From this iteration on, a random half
# of the merge targets drop their own proposals, which breaks up all such chains in parallel.
_FIRST_RANDOM_PASS = 8


def modularity_communities(edges: DataFrame, weight: str = "n") -> DataFrame:
    """Return each vertex's ``name`` and ``community`` (its smallest name), ignoring self-loops and direction."""
    symmetric = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    graph = _aggregate_edges(
        non_loops.select(
            F.inline(symmetric), F.col(weight).cast("double").alias("weight")
        )
    )
    total_degree = graph.agg(F.sum("weight")).first()[0] or 1.0
    membership = materialize(
        graph.select(F.col("src").alias("name"), F.col("src").alias("group")).distinct()
    )

    for iteration in count():
        candidates = proposals = materialize(
            _propose_merges(graph, total_degree, iteration)
        )
        if proposals.isEmpty():
            break
        if iteration >= _FIRST_RANDOM_PASS:
            pinned = (
                proposals.filter(F.hash("host", F.lit(iteration)) > 0)
                .select(F.col("host").alias("guest"))
                .distinct()
            )
            candidates = join_lookup(proposals, pinned, ["guest"], "left_anti")
        merges = materialize(_select_compatible_merges(candidates, total_degree))
        stale = membership, graph, proposals, merges
        membership = materialize(_relabel(membership, "group", merges))
        graph = _aggregate_edges(
            _relabel(_relabel(graph, "src", merges), "dst", merges)
        )
        release(*stale)

    release(graph, proposals)
    return with_group_aggregates(
        membership, membership, ["group"], community=F.min("name")
    ).select("name", "community")


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    """Sum edge weights per ordered pair of communities. Intra-community weight is kept as a self-loop."""
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _propose_merges(edges: DataFrame, total_degree: float, iteration: int) -> DataFrame:
    """Return each community (``guest``) whose best merge has positive gain and targets a higher-degree ``host``."""

    def sort_key(endpoint: str) -> Column:
        tie_break = F.xxhash64(endpoint, F.lit(iteration))
        return F.struct(
            F.col(f"{endpoint}_degree").alias("degree"),
            tie_break.alias("lot"),
            F.col(endpoint).alias("name"),
        )

    degrees = edges.groupBy("src").agg(F.sum("weight"))
    cross_edges = edges.filter(F.col("src") != F.col("dst"))
    for endpoint in ("src", "dst"):
        cross_edges = join_lookup(
            cross_edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    gain = F.col("weight") - F.col("src_degree") * F.col("dst_degree") / total_degree
    best_merges = (
        cross_edges.filter(gain > 0)
        .groupBy("src", "src_degree")
        .agg(
            F.max(F.struct(gain.alias("gain"), sort_key("dst").alias("host"))).alias(
                "best"
            )
        )
    )
    proposals = best_merges.filter(sort_key("src") < F.col("best.host"))
    return proposals.select("src", "src_degree", "best.host.name", "best.gain").toDF(
        "guest", "degree", "host", "gain"
    )


def _select_compatible_merges(proposals: DataFrame, total_degree: float) -> DataFrame:
    """Select the proposed merges that can be applied in the same iteration.

    A target must not itself merge into another community. Communities with the same target also merge with each
    other, which can reduce modularity, so each target accepts its best proposal plus those whose gain exceeds that cost.
    """
    eligible = join_lookup(
        proposals, proposals.select(F.col("guest").alias("host")), ["host"], "left_anti"
    )
    with_stats = with_group_aggregates(
        eligible,
        eligible,
        ["host"],
        all_degree=F.sum("degree"),
        best=F.max(F.struct("gain", "guest")),
    )
    cost = F.col("degree") * (F.col("all_degree") - F.col("degree")) / total_degree
    return with_stats.filter(
        (F.col("guest") == F.col("best.guest")) | (F.col("gain") > cost)
    ).select("guest", "host")


def _relabel(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = join_lookup(rows, merges.withColumnRenamed("guest", column), [column])
    return joined.withColumn(column, F.coalesce("host", column)).drop("host")
