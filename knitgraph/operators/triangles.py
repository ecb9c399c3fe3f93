"""Triangles by intersecting degree-ordered adjacency lists.

Each vertex keeps its out-neighbours in rank order.  For a vertex ``a`` and each
out-neighbour ``b``, the out-neighbours of ``a`` ranked above ``b`` that are also
out-neighbours of ``b`` close one triangle each, found once, at its lowest-ranked
corner.  No wedge row is ever built: one join of (a, b, tail of a's list) with b's list
and an ``array_intersect`` do the work.  Lists hold at most sqrt(2m) ids, so no group
or row grows with a hub's degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.degrees import ranked_adjacency


def _middle(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def closing_sets(edges: DataFrame, degree_table: DataFrame | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """``(low, mid, tops)``: for each oriented edge low->mid, the vertices closing it.

    ``tops`` holds every ``c`` ranked above ``mid`` adjacent to both; rows with an empty
    set are dropped.  Every triangle appears exactly once as ``(low, mid, c)``.  ``by``
    names key columns of independent graphs held in one table.

    The lists sent along edges outweigh all else by far.  They stream past a hash table of each
    vertex's own list, which needs no sorting: one short row per vertex, even for a hub.
    """
    adj = ranked_adjacency(edges, degree_table, by)
    paths = (adj.select(*by, "vertex", "out", F.posexplode("out").alias("pos", "mid"))
             .select(*by, F.col("vertex").alias("low"), "mid",
                     F.slice("out", F.col("pos") + 2,
                             F.size("out") - F.col("pos") - 1).alias("later"))
             .where(F.size("later") > 0))
    mid_out = adj.select(*by, F.col("vertex").alias("mid"), F.col("out").alias("mid_out"))
    return (paths.join(mid_out.hint("shuffle_hash"), [*by, "mid"])
            .select(*by, "low", "mid", F.array_intersect("later", "mid_out").alias("tops"))
            .where(F.size("tops") > 0))


def list_triangles(edges: DataFrame, degree_table: DataFrame | None = None) -> DataFrame:
    """Triangles ``(u, v, center)`` in id order: center < u < v, one row each."""
    sets = closing_sets(edges, degree_table)
    tri = sets.select("low", "mid", F.explode("tops").alias("top"))
    a, b, c = F.col("low"), F.col("mid"), F.col("top")
    return tri.select(_middle(a, b, c).alias("u"),
                      F.greatest(a, b, c).alias("v"),
                      F.least(a, b, c).alias("center"))


def vertex_triangles(edges: DataFrame, degree_table: DataFrame | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """``(vertex, triangles)`` for vertices in at least one triangle.

    Credits come straight from the closing sets: the two lower corners get the set size
    at once, only the top corners are exploded, and the sum is a partial aggregate.
    """
    sets = closing_sets(edges, degree_table, by)
    n = F.size("tops").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("low").alias("vertex"), n.alias("t")),
                F.struct(F.col("mid").alias("vertex"), n.alias("t"))),
        F.transform("tops", lambda x: F.struct(x.alias("vertex"), F.lit(1).cast("bigint").alias("t"))))
    return (sets.select(*by, F.explode(credits).alias("c"))
            .groupBy(*by, F.col("c.vertex").alias("vertex"))
            .agg(F.sum("c.t").alias("triangles")))


def triangles_per_vertex(triangles: DataFrame) -> DataFrame:
    """``(vertex, triangles)`` from a triangle list: each triangle credits its corners."""
    return (triangles.select(F.explode(F.array("u", "v", "center")).alias("vertex"))
            .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))


def triangle_total(edges: DataFrame, degree_table: DataFrame | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """One row ``triangles``: the number of triangles, 0 when there are none.

    With ``by``, one row per key that has at least one triangle.
    """
    sets = closing_sets(edges, degree_table, by)
    return sets.groupBy(*by).agg(F.coalesce(F.sum(F.size("tops")), F.lit(0)).cast("bigint").alias("triangles"))


def triangle_count(triangles: DataFrame) -> DataFrame:
    """One row ``triangles``: rows of a triangle list."""
    return triangles.agg(F.count(F.lit(1)).cast("bigint").alias("triangles"))


def edge_support(edges: DataFrame, degree_table: DataFrame | None = None) -> DataFrame:
    """``(u, v, support)``: triangles containing each edge, 0 for edges in none."""
    tri = list_triangles(edges, degree_table)
    sides = tri.select(F.explode(F.array(
        F.struct(F.col("center").alias("u"), F.col("u").alias("v")),
        F.struct(F.col("center").alias("u"), F.col("v").alias("v")),
        F.struct(F.col("u").alias("u"), F.col("v").alias("v")))).alias("e"))
    counts = sides.groupBy("e.u", "e.v").agg(F.count(F.lit(1)).alias("support"))
    return (edges.select("u", "v").join(counts, ["u", "v"], "left")
            .select("u", "v", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")))
