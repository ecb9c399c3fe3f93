"""Consecutive numbers for the vertices of a graph, given out by all tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.structure import _cut

_ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in its lower 33 bits


def number_vertices(degree_table: DataFrame) -> DataFrame:
    """``(number, vertex)`` from 1 to n without gaps: larger degree first, then smaller id.

    The vertices are sorted in ranges.  Every range counts its own rows, and starts where the
    ranges before it end; only one row per range is needed to work that out.
    """
    placed = _cut(degree_table.orderBy(F.col("degree").desc(), "vertex")
                  .select("vertex", F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", _ROW_BITS).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts, before = [], 0
    for row in sizes:
        starts.append((row.part, before))
        before += row.n
    offsets = placed.sparkSession.createDataFrame(starts, "part long, before long")
    row_in_part = F.col("place") - F.shiftleft(F.col("part"), _ROW_BITS)
    return placed.select("vertex", "place", part).join(F.broadcast(offsets), "part").select(
        (F.col("before") + row_in_part + 1).alias("number"), "vertex")


def number_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(low_number, high_number, low_vertex, high_vertex)`` for every edge, lower number first."""
    def end(name: str) -> DataFrame:
        return numbers.select(F.col("vertex").alias(name), F.struct("number", "vertex").alias(f"{name}_end"))

    ends = edges.select("u", "v").join(end("u"), "u").join(end("v"), "v")
    low, high = F.least("u_end", "v_end"), F.greatest("u_end", "v_end")
    return ends.select(low["number"].alias("low_number"), high["number"].alias("high_number"),
                       low["vertex"].alias("low_vertex"), high["vertex"].alias("high_vertex"))
