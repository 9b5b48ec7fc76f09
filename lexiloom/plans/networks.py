"""Bigram graph jobs. Each edge is a bigram without stop words that occurs more than ``above`` times in the books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiloom.graphs.communities import modularity_communities
from lexiloom.graphs.components import connected_components
from lexiloom.graphs.pagerank import pagerank
from lexiloom.graphs.vertices import degrees, vertices
from lexiloom.plans.phrases import bigram_counts
from lexiloom.runtime.scratch import resolve_output_location
from lexiloom.sources.tables import Table

EDGE_THRESHOLD = 20


def bigram_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    above: int = EDGE_THRESHOLD
) -> DataFrame:
    """Build the directed graph of frequent bigrams. Writes ``bigram_edges`` and ``bigram_vertices``."""
    output = resolve_output_location(spark, output_dir)
    edges = Table(output / "bigram_edges").replace(
        _build_bigram_edges(spark, data_dir, above)
    )
    Table(output / "bigram_vertices").replace(vertices(edges))
    return edges


def graph_vertices(
    spark: SparkSession, data_dir: str, *, above: int = EDGE_THRESHOLD
) -> DataFrame:
    """Return the vertices of the bigram graph with their degrees and total edge weights."""
    return degrees(_build_bigram_edges(spark, data_dir, above))


def bigram_components(
    spark: SparkSession, data_dir: str, *, above: int = EDGE_THRESHOLD
) -> DataFrame:
    """Find the connected components of the bigram graph, each labelled with its first word in sort order."""
    return connected_components(
        _build_bigram_edges(spark, data_dir, above)
    ).withColumnRenamed("name", "word")


def bigram_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = EDGE_THRESHOLD,
    damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each word in the bigram graph, accurate to 0.1%."""
    return pagerank(
        _build_bigram_edges(spark, data_dir, above), damping=damping
    ).withColumnRenamed("name", "word")


def word_communities(
    spark: SparkSession, data_dir: str, *, above: int = EDGE_THRESHOLD
) -> DataFrame:
    """Detect communities in the bigram graph by modularity, each labelled with its first word in sort order."""
    return modularity_communities(
        _build_bigram_edges(spark, data_dir, above)
    ).withColumnRenamed("name", "word")


def _build_bigram_edges(spark: SparkSession, data_dir: str, above: int) -> DataFrame:
    return (
        bigram_counts(spark, data_dir)
        .filter(F.col("n") > above)
        .toDF("src", "dst", "n")
    )
