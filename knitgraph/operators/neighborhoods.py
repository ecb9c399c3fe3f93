"""How tightly vertices and communities are knit compared with the rest of the graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.degrees import degrees
from knitgraph.operators.structure import _cut
from knitgraph.operators.triangles import vertex_triangles


def egonet_anomalies(edges: DataFrame) -> DataFrame:
    """``(vertex, degree, egonet_edges, expected_edges, ratio)`` for every vertex.

    ``egonet_edges`` counts the edges among a vertex and its neighbours.  What a vertex of its
    degree can expect is read off a straight line fitted to the logarithms of both figures
    over all vertices (Akoglu et al., 2010).  A ratio well above 1 marks a near-clique, one
    well below 1 a near-star.
    """
    degree_table = degrees(edges)
    egonets = _cut(degree_table.join(vertex_triangles(edges, degree_table), "vertex", "left").select(
        "vertex", "degree", (F.col("degree") + F.coalesce("triangles", F.lit(0))).alias("egonet_edges")))
    x, y = F.log(F.col("degree").cast("double")), F.log(F.col("egonet_edges").cast("double"))
    fit = egonets.agg(F.avg(x).alias("x"), F.avg(y).alias("y"), F.covar_pop(x, y).alias("together"),
                      F.var_pop(x).alias("spread"), (F.min("degree") < F.max("degree")).alias("varies")).first()
    slope = fit["together"] / fit["spread"] if fit["varies"] else 0.0
    start = fit["y"] - slope * fit["x"] if fit["y"] is not None else math.nan
    rows = egonets.withColumn("expected_edges", F.exp(F.lit(start) + F.lit(slope) * x))
    return rows.withColumn("ratio", F.col("egonet_edges") / F.col("expected_edges"))


def community_quality(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(community, vertices, internal_edges, boundary_edges, conductance, modularity)``.

    ``labels`` gives each ``vertex`` its community as ``label``.  Conductance is the share of a
    community's edge ends that lead out of it (or of the rest's, if that has fewer ends);
    it is NULL where one side has no ends.  ``modularity`` is the community's part in the
    modularity of the whole division.
    """
    total = float(edges.count())
    labelled = edges.select("u", "v")
    for end in ("u", "v"):
        labelled = labelled.join(labels.select(F.col("vertex").alias(end), F.col("label").alias(f"{end}_label")), end)

    def counted(label: str, inside: int) -> F.Column:
        return F.struct(F.col(label).alias("community"), F.lit(inside).alias("inside"), F.lit(1 - inside).alias("across"))

    ends = F.when(F.col("u_label") == F.col("v_label"), F.array(counted("u_label", 1))).otherwise(
        F.array(counted("u_label", 0), counted("v_label", 0)))
    by_edges = labelled.select(F.inline(ends)).groupBy("community").agg(
        F.sum("inside").alias("internal_edges"), F.sum("across").alias("boundary_edges"))
    sizes = labels.groupBy(F.col("label").alias("community")).agg(F.count(F.lit(1)).alias("vertices"))
    volume = (2 * F.col("internal_edges") + F.col("boundary_edges")).cast("double")
    return sizes.join(by_edges, "community").select(
        "community", "vertices", "internal_edges", "boundary_edges",
        F.try_divide(F.col("boundary_edges").cast("double"), F.least(volume, 2 * total - volume)).alias("conductance"),
        (F.try_divide(F.col("internal_edges").cast("double"), F.lit(total))
         - F.pow(F.try_divide(volume, F.lit(2 * total)), F.lit(2.0))).alias("modularity"))
