"""Structure jobs over the cleaned graph of the edge_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import degrees as D
from knitgraph.operators import neighborhoods as N
from knitgraph.operators import reachability
from knitgraph.operators import structure as ST
from knitgraph.operators import triangles as TR
from knitgraph.operators.distances import distance_counts, distance_quantile
from knitgraph.operators.lookalikes import lookalikes
from knitgraph.operators.random_graphs import triangle_significance as compare_with_chance
from knitgraph.operators.recommendations import recommend_neighbors
from knitgraph.plans.tables import clean_graph, raw_edges


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    # Iterative jobs read the graph many times: materialise it once.
    return ST._cut(clean_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.connected_components(_graph(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return ST.component_sizes(g, ST.connected_components(g))


def k_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.core_numbers(_graph(spark, data_dir))


def k_truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return ST.truss_numbers(g, TR.list_triangles(g))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.pagerank(_graph(spark, data_dir))


def top_hub(edges: DataFrame):
    """The vertex of largest degree, ties to the smaller id (None for no edges)."""
    row = (D.degrees(edges).orderBy(F.col("degree").desc(), F.col("vertex").asc())
           .select("vertex").first())
    return None if row is None else row[0]


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    source = top_hub(g)
    if source is None:
        return spark.createDataFrame([], "vertex bigint, hops bigint")
    return ST.hop_distances(g, source)


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.label_propagation(_graph(spark, data_dir), rounds=10)


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, edges, conductance and modularity of every label propagation community."""
    g = _graph(spark, data_dir)
    return N.community_quality(g, ST.label_propagation(g, rounds=10))


def egonet_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges around every vertex against what its degree lets expect."""
    return N.egonet_anomalies(_graph(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of mutual reachability along the direction of the raw lines."""
    return reachability.strongly_connected_components(raw_edges(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vertex, the ten non-neighbours that share the most neighbours with it."""
    return recommend_neighbors(_graph(spark, data_dir), k=10)


def effective_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hops within which half and nine tenths of all connected pairs lie."""
    counts = distance_counts(_graph(spark, data_dir))
    return spark.createDataFrame([(q, distance_quantile(counts, q)) for q in (0.5, 0.9)], "quantile double, hops double")


def lookalike_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with three or more common neighbours that are half of all their neighbours or more."""
    return lookalikes(_graph(spark, data_dir), min_common=3, min_similarity=0.5)


def triangle_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triangle total against that of random graphs with the same degrees."""
    return compare_with_chance(_graph(spark, data_dir))
