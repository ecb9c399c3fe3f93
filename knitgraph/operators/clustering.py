"""Clustering coefficients and the measures built on them.

Local clustering of v is 2 t(v) / (d(v) (d(v) - 1)): the share of pairs of v's
neighbours that are joined.  It is computed in double precision and is NULL where the
denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.combine import side_by_side


def coefficient(t: Column, d: Column) -> Column:
    """2 t / (d (d - 1)) in doubles; NULL when d (d - 1) is 0."""
    dd = d.cast("double")
    return F.try_divide(t.cast("double") * 2, dd * (dd - 1))


def local_clustering(vertex_triangles: DataFrame, degree_table: DataFrame,
                     include_zero: bool = False) -> DataFrame:
    """``(vertex, coefficient)``.

    By default one row per vertex with a triangle row and a degree row (vertices in no
    triangle are omitted).  With ``include_zero`` every vertex of the degree table gets
    a row, carrying degree and triangles too: 0.0 for no triangle, NULL for degree 1.
    """
    if not include_zero:
        return (vertex_triangles.join(degree_table, "vertex")
                .select("vertex", coefficient(F.col("triangles"), F.col("degree"))
                        .alias("coefficient")))
    joined = degree_table.join(vertex_triangles, "vertex", "left")
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint")
    return joined.select("vertex", "degree", t.alias("triangles"),
                         coefficient(t, F.col("degree")).alias("coefficient"))


def triad_counts(degree_table: DataFrame, vertex_triangles: DataFrame) -> DataFrame:
    """``(vertex, degree, pairs, closed, open)`` for every vertex of the degree table."""
    joined = degree_table.join(vertex_triangles, "vertex", "left")
    pairs = F.expr("degree * (degree - 1) div 2")
    closed = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint")
    return joined.select("vertex", "degree", pairs.alias("pairs"), closed.alias("closed"),
                         (pairs - closed).alias("open"))


def average_clustering(with_zeros: DataFrame) -> DataFrame:
    """One row: listed_average, degree2_average, all_average.

    ``with_zeros`` is the ``include_zero`` output of :func:`local_clustering`.  The
    first average is over vertices with a triangle (what the plain output lists), the
    second over vertices of degree 2 or more, the third over all vertices with 0 for
    degree 1.
    """
    c = F.col("coefficient")
    t = F.col("triangles")
    d = F.col("degree")
    return with_zeros.agg(
        F.avg(F.when(t >= 1, c)).alias("listed_average"),
        F.avg(F.when(d >= 2, c)).alias("degree2_average"),
        F.avg(F.coalesce(c, F.lit(0.0))).alias("all_average"))


def clustering_by_degree(with_zeros: DataFrame) -> DataFrame:
    """``(degree, vertices, average_coefficient)`` for every degree of 2 or more."""
    return (with_zeros.where(F.col("degree") >= 2)
            .groupBy("degree")
            .agg(F.count(F.lit(1)).alias("vertices"),
                 F.avg("coefficient").alias("average_coefficient")))


def global_transitivity(triangles_total: DataFrame, degree_table: DataFrame) -> DataFrame:
    """One row: triangles, triples (all connected triples), transitivity = 3T / triples."""
    triples = degree_table.agg(
        F.expr("coalesce(sum(degree * (degree - 1) div 2), 0)").alias("triples"))
    both = side_by_side(triangles_total.select("triangles"), triples)
    return both.select(
        "triangles", "triples",
        F.try_divide(F.col("triangles").cast("double") * 3,
                     F.col("triples").cast("double")).alias("transitivity"))
