"""Edge cleaning: loops, direction and repeats.

RawEdges are ``(src, dst)`` rows with loops, repeats and both directions; Edges are the
simple undirected graph ``(u, v)`` with ``u < v`` and one row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_self_loops(raw: DataFrame) -> DataFrame:
    """Rows whose ends differ; rows with a NULL end are dropped as well."""
    return raw.where(F.col("src") != F.col("dst"))


def canonicalize_edges(raw: DataFrame) -> DataFrame:
    """Smaller id first: ``(u, v)`` with ``u <= v``, one row per input row.

    Other columns (such as ``line_id``) are kept in front.  Rows with a NULL end are
    dropped, because least/greatest would otherwise turn them into loops.
    """
    keep = [c for c in raw.columns if c not in ("src", "dst")]
    return (raw.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select(*keep,
                    F.least("src", "dst").alias("u"),
                    F.greatest("src", "dst").alias("v")))


def dedupe_edges(pairs: DataFrame) -> DataFrame:
    """One row per distinct ``(u, v)``; a hash aggregate with map-side combine."""
    return pairs.select("u", "v").distinct()


def simplify_graph(raw: DataFrame) -> DataFrame:
    """The simple undirected graph of raw edges: no loops, ``u < v``, no repeats."""
    # Joins add a non-null test to the side that needs one; stated here for all of them, the
    # graph's plan is the same everywhere and the raw lines are parsed once.
    return dedupe_edges(canonicalize_edges(drop_self_loops(raw)).where("u IS NOT NULL AND v IS NOT NULL"))


def directed_arcs(raw: DataFrame) -> DataFrame:
    """Distinct directed arcs ``(src, dst)`` without loops."""
    return drop_self_loops(raw).select("src", "dst").distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` as the two arcs ``(x, y)`` and ``(y, x)``."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("x"), F.col("v").alias("y")),
        F.struct(F.col("v").alias("x"), F.col("u").alias("y")))).alias("a")
    ).select("a.x", "a.y")


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of the edges, as ``vertex``."""
    return (edges.select(F.explode(F.array("u", "v")).alias("vertex"))
            .distinct())
