"""Derives vertices and their degrees from an edge DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import total


def vertices(edges: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``name``. Each ``per`` group is a separate graph."""
    return edges.select(*per, F.explode(F.array("src", "dst")).alias("name")).distinct()


def degrees(edges: DataFrame, weight: str = "n") -> DataFrame:
    """Return each vertex's in-degree and out-degree, unweighted and weighted. A self-loop counts in both directions."""
    endpoints = edges.select(
        weight, F.posexplode(F.array("src", "dst")).alias("end", "name")
    )
    is_outgoing = F.col("end") == 0
    return endpoints.groupBy("name").agg(
        F.count_if(is_outgoing).alias("out_degree"),
        F.count_if(~is_outgoing).alias("in_degree"),
        total(F.when(is_outgoing, F.col(weight))).alias("out_weight"),
        total(F.when(~is_outgoing, F.col(weight))).alias("in_weight"),
    )
