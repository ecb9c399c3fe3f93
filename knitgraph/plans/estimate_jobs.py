"""Estimate jobs over the cleaned graph of the edge_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import degrees as D
from knitgraph.operators import estimates as X
from knitgraph.operators import triangles as TR
from knitgraph.operators.combine import side_by_side
from knitgraph.plans.tables import clean_graph, raw_edges


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.vertex_count(raw_edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.degree_quantiles(D.degrees(clean_graph(spark, data_dir)))


def approx_heavy_hitter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.heavy_hitters(D.degrees(clean_graph(spark, data_dir)))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.triangle_estimate(clean_graph(spark, data_dir))


def approx_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.vertex_triangle_estimate(clean_graph(spark, data_dir))


def approx_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 T / triples, both exact: triangles are found without building triples, and triples are
    counted from degrees."""
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    triples = deg.agg(F.expr("coalesce(sum(degree * (degree - 1) div 2), 0)").alias("triples"))
    both = side_by_side(TR.triangle_total(g), triples)
    return both.select(F.try_divide(F.col("triangles").cast("double") * 3,
                                    F.col("triples").cast("double")).alias("transitivity_estimate"))


def approx_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.average_clustering_estimate(clean_graph(spark, data_dir))
