"""Stored degrees and triangle counts, brought up to date when a new edge-list file arrives.

A snapshot is a folder with the clean ``edges`` and the ``metrics`` of their vertices.  An
update reads one snapshot and writes the next; it never changes the one it read, so a job that
was stopped is run again.  Only edges that touch a new edge are searched for triangles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import degrees as D
from knitgraph.operators import triangles as TR
from knitgraph.operators.clustering import coefficient
from knitgraph.operators.edges import simplify_graph
from knitgraph.plans.tables import edge_lines
from knitgraph.session import fresh_dir
from knitgraph.sources.edge_text import read_edge_list

EDGES_SCHEMA = "u bigint, v bigint"
METRICS_SCHEMA = "vertex bigint, degree bigint, triangles bigint"


def _edges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGES_SCHEMA).parquet(f"{path}/edges")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """``(vertex, degree, triangles)`` of every vertex of the snapshot at ``path``."""
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{path}/metrics")


def _credits(degrees: DataFrame, triangles: DataFrame) -> DataFrame:
    """Both counts as rows that add up per vertex."""
    return degrees.selectExpr("vertex", "degree", "0L AS triangles").unionByName(
        triangles.select("vertex", F.lit(0).cast("bigint").alias("degree"), "triangles"))


def _total(credits: DataFrame) -> DataFrame:
    return credits.groupBy("vertex").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))


def store_graph(edges: DataFrame, path: str) -> None:
    """Write the first snapshot: a simple graph ``(u, v)`` and its vertices' metrics."""
    edges.select("u", "v").write.mode("overwrite").parquet(f"{path}/edges")
    stored = _edges(edges.sparkSession, path)
    degrees = D.degrees(stored)
    _total(_credits(degrees, TR.vertex_triangles(stored, degrees))).write.mode("overwrite").parquet(f"{path}/metrics")


def add_edges(edges: DataFrame, earlier: str, path: str) -> None:
    """Write the snapshot at ``path``: the one at ``earlier`` with the simple graph ``edges`` added.

    Edges that are stored already change nothing.  Every triangle that holds a new edge
    consists of edges with an end in common with it.  Triangles are counted among such edges
    with and without the new ones, and the difference is added to the stored counts.
    """
    spark = edges.sparkSession
    before = _edges(spark, earlier)
    edges.select("u", "v").join(before, ["u", "v"], "left_anti").write.mode("overwrite").parquet(f"{path}/added")
    added = spark.read.schema(EDGES_SCHEMA).parquet(f"{path}/added")
    before.unionByName(added).write.mode("overwrite").parquet(f"{path}/edges")

    gained = D.degrees(added)
    ends = gained.select("vertex")
    near = (before.join(ends.withColumnRenamed("vertex", "u"), "u", "left_semi").select("u", "v")
            .unionByName(before.join(ends.withColumnRenamed("vertex", "v"), "v", "left_semi").select("u", "v")).distinct())
    near.write.mode("overwrite").parquet(f"{path}/near")
    near = spark.read.schema(EDGES_SCHEMA).parquet(f"{path}/near")
    lost = TR.vertex_triangles(near).select("vertex", (-F.col("triangles")).alias("triangles"))
    found = TR.vertex_triangles(near.unionByName(added)).unionByName(lost)
    (_total(read_metrics(spark, earlier).unionByName(_credits(gained, found)))
     .write.mode("overwrite").parquet(f"{path}/metrics"))


def changed_vertices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Old and new degree, triangles and clustering coefficient of every vertex whose counts differ.

    A vertex that one side lacks counts as having degree 0 there.
    """
    sides = before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))

    def of(name: str, new: bool):
        return F.coalesce(F.sum(F.when(F.col("new") == new, F.col(name))), F.lit(0)).alias(f"{'new' if new else 'old'}_{name}")

    both = sides.groupBy("vertex").agg(of("degree", False), of("degree", True), of("triangles", False), of("triangles", True))
    return (both.where("old_degree <> new_degree OR old_triangles <> new_triangles")
            .withColumn("old_coefficient", coefficient(F.col("old_triangles"), F.col("old_degree")))
            .withColumn("new_coefficient", coefficient(F.col("new_triangles"), F.col("new_degree"))))


def clustering_after_new_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that the newest edge-list file, the one with the greatest name, has changed."""
    lines = edge_lines(spark, data_dir)
    newest = F.lit(lines.agg(F.max("file")).first()[0])
    earlier, current = fresh_dir(spark, "graph"), fresh_dir(spark, "graph")
    store_graph(simplify_graph(read_edge_list(lines.where(F.col("file") < newest))), earlier)
    add_edges(simplify_graph(read_edge_list(lines.where(F.col("file") == newest))), earlier, current)
    return changed_vertices(read_metrics(spark, earlier), read_metrics(spark, current))
