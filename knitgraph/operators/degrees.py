"""Degrees, degree order and adjacency.

Degree order ranks a vertex below another when its degree is smaller, or equal with a
smaller id.  Pointing every edge from its lower- to its higher-ranked end caps every
vertex's out-degree at sqrt(2m), which keeps hubs from generating wedges and keeps every
adjacency list small enough to hold in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def degrees(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(vertex, degree)``: endpoint occurrences per vertex.

    It does not clean: over raw rows a repeated edge counts again and a loop credits
    its vertex twice.  Counting is a partial aggregate, so a hub vertex costs one row
    per map task before the shuffle.  ``by`` names key columns of independent graphs
    held in one table (such as one graph per day); they are kept in front.
    """
    ends = [c for c in ("u", "v") if c in edges.columns] or ["src", "dst"]
    return (edges.select(*by, F.explode(F.array(*ends)).alias("vertex"))
            .groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("degree")))


def edge_count(degree_table: DataFrame) -> DataFrame:
    """One row ``edges``: half the degree sum, 0 for an empty graph."""
    return degree_table.agg(F.expr("coalesce(sum(degree), 0) div 2").alias("edges"))


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row holding the row count of ``df`` as ``name``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def attach_degrees(edges: DataFrame, degree_table: DataFrame,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """``(u, v, u_degree, v_degree)``: both endpoint degrees on every edge.

    Two shuffled equi-joins; the degree table grows with the graph, so no broadcast is
    forced (adaptive execution may still pick one once the real size is known).  A hub's
    edges share one key.  Adaptive execution splits such a key only where both sides are
    shuffled for the join, and a degree table fresh from its aggregate is not; a second key
    that always agrees makes it so.  It is never NULL, or Spark would test one side for that and
    no longer see that both sides come from the same edges.
    """
    def agrees(vertex: str) -> Column:
        return F.coalesce(F.pmod(F.col(vertex), F.lit(1)), F.lit(0)).alias("split")

    def side(end: str) -> DataFrame:
        return degree_table.select(*by, F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree"), agrees("vertex"))

    with_u = edges.select(*by, "u", "v", agrees("u")).join(side("u"), [*by, "u", "split"])
    with_v = with_u.select(*by, "u", "v", "u_degree", agrees("v")).join(side("v"), [*by, "v", "split"])
    return with_v.select(*by, "u", "v", "u_degree", "v_degree")


def ranks_below(x: Column, dx: Column, y: Column, dy: Column) -> Column:
    """True when x ranks below y in degree order."""
    return (dx < dy) | ((dx == dy) & (x < y))


def orient_by_degree(edge_degrees: DataFrame, keep_degree: bool = False,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """``(src, dst)``: every edge pointed from its lower- to its higher-ranked end.

    With ``keep_degree`` the degree of ``dst`` is kept as ``dst_degree``.
    """
    u, v = F.col("u"), F.col("v")
    ud, vd = F.col("u_degree"), F.col("v_degree")
    keep = ranks_below(u, ud, v, vd)
    cols = [*by, F.when(keep, u).otherwise(v).alias("src"),
            F.when(keep, v).otherwise(u).alias("dst")]
    if keep_degree:
        cols.append(F.when(keep, vd).otherwise(ud).alias("dst_degree"))
    # Stated here, the non-null tests that joins add are the same wherever the lists are used,
    # and adjacency lists are built once.
    return edge_degrees.select(*cols).where("src IS NOT NULL AND dst IS NOT NULL")


def oriented_edges(edges: DataFrame, degree_table: DataFrame | None = None,
                   keep_degree: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Degree-ordered edges straight from Edges."""
    if degree_table is None:
        degree_table = degrees(edges, by)
    return orient_by_degree(attach_degrees(edges, degree_table, by), keep_degree, by)


def adjacency_lists(oriented: DataFrame) -> DataFrame:
    """``(vertex, neighbors)``: out-neighbours of each source, ascending by id."""
    return (oriented.groupBy("src")
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
            .withColumnRenamed("src", "vertex"))


def ranked_adjacency(edges: DataFrame, degree_table: DataFrame | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """``(vertex, out)``: out-neighbours of each vertex in ascending rank order."""
    return ranked_lists(oriented_edges(edges, degree_table, keep_degree=True, by=by), by)


def ranked_lists(oriented: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The same from edges that are already oriented, with ``dst_degree``."""
    return (oriented.groupBy(*by, "src")
            .agg(F.sort_array(F.collect_list(F.struct("dst_degree", "dst"))).alias("out"))
            .select(*by, F.col("src").alias("vertex"),
                    F.transform("out", lambda s: s["dst"]).alias("out")))


def out_degrees(oriented: DataFrame) -> DataFrame:
    return oriented.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def wedge_count(oriented: DataFrame) -> DataFrame:
    """One row ``wedges``: sum of C(out, 2) under the given orientation.

    Counts wedges without building any; 0 for an empty graph.
    """
    return out_degrees(oriented).agg(
        F.expr("coalesce(sum(out_degree * (out_degree - 1) div 2), 0)").alias("wedges"))
