"""Strongly connected components of a directed graph.

Each round colours every vertex with the smallest id that reaches it, along the arcs.  The
vertices of one colour that reach back to the id they are coloured with are its component.
What is left goes into the next round.  Only vertices whose colour has just changed pass it
on, and every step is cut from its lineage by a checkpoint in the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.structure import _cut


def _held_by(arcs: DataFrame, end: str) -> DataFrame:
    """The arcs kept in place by one end, so that rounds which join on it don't move them again."""
    parts = int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = arcs.repartition(parts, end).sortWithinPartitions(end).persist()
    held.count()  # Spark sees how rows are partitioned only once they are there.
    return held


def _inside(arcs: DataFrame) -> DataFrame:
    """Arcs whose tail has an arc into it and whose head has one out of it: no others can
    lie on a cycle."""
    entered = arcs.select(F.col("dst").alias("src")).distinct()
    left = arcs.select(F.col("src").alias("dst")).distinct()
    return arcs.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def _smallest_ancestors(arcs: DataFrame) -> DataFrame:
    """``(vertex, colour)``: the smallest id that reaches each vertex, itself included."""
    colours = _cut(arcs.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
                   .select("vertex", F.col("vertex").alias("colour"), F.lit(True).alias("changed")))
    arcs = _held_by(arcs, "src")
    while not colours.where("changed").isEmpty():
        offers = (arcs.join(colours.where("changed").select(F.col("vertex").alias("src"), "colour"), "src")
                  .groupBy(F.col("dst").alias("vertex")).agg(F.min("colour").alias("offer")))
        colours = _cut(colours.select("vertex", "colour").join(offers, "vertex", "left").select(
            "vertex", F.least("colour", "offer").alias("colour"),
            F.coalesce(F.col("offer") < F.col("colour"), F.lit(False)).alias("changed")))
    arcs.unpersist()
    return colours.select("vertex", "colour")


def _reaching_back(arcs: DataFrame) -> DataFrame:
    """``(vertex, component)``: vertices that reach the id their ``colour`` names over ``arcs``,
    which join vertices of one colour only."""
    frontier = _cut(arcs.select(F.col("colour").alias("vertex"), F.col("colour").alias("component")).distinct())
    reached, arcs = frontier, _held_by(arcs, "dst")
    while True:
        step = (arcs.join(frontier.select(F.col("vertex").alias("dst")), "dst")
                .select(F.col("src").alias("vertex"), F.col("colour").alias("component")).distinct())
        frontier = _cut(step.join(reached.select("vertex"), "vertex", "left_anti"))
        if frontier.isEmpty():
            arcs.unpersist()
            return reached
        reached = reached.unionByName(frontier)


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every end of an arc ``(src, dst)``.

    A component is named by its smallest vertex; a vertex on no directed cycle is its own.
    """
    arcs = _cut(arcs.select("src", "dst").where("src <> dst").distinct())
    everyone = arcs.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    found, rest = [], _cut(_inside(arcs))
    while not rest.isEmpty():
        colours = _smallest_ancestors(rest)
        alike = _cut(rest.join(colours.withColumnRenamed("vertex", "src"), "src")
                     .join(colours.select(F.col("vertex").alias("dst"), F.col("colour").alias("dst_colour")), "dst")
                     .where(F.col("colour") == F.col("dst_colour")).select("src", "dst", "colour"))
        members = _cut(_reaching_back(alike))
        found.append(members)
        outside = (alike.join(members.select(F.col("vertex").alias("src")), "src", "left_anti")
                   .join(members.select(F.col("vertex").alias("dst")), "dst", "left_anti"))
        rest = _cut(_inside(outside))
    if not found:
        return everyone.select("vertex", F.col("vertex").alias("component"))
    return (everyone.join(reduce(DataFrame.unionByName, found), "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
