"""Estimates for graphs too large to count exactly, each in one distributed pass.

Sampling is by a seeded 64-bit hash of the sampled item, so reruns repeat and every
task decides alone, with no driver-side sample.  Triangles are estimated from a fixed number of
wedges; the other samples are a fixed share of the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.clustering import coefficient
from knitgraph.operators.degrees import degrees, oriented_edges, ranked_lists, wedge_count
from knitgraph.operators.structure import _cut
from knitgraph.operators.triangles import closing_sets

SEED = 42
_SCALE = float(2 ** 63)


def keep(p: float, *cols, seed: int = SEED) -> Column:
    """True for a uniform, seeded share ``p`` of the rows, decided by hashing ``cols``."""
    if p >= 1.0:
        return F.lit(True)
    h = F.xxhash64(F.lit(seed), *cols).cast("double")
    return (h + _SCALE) / (2 * _SCALE) < F.lit(p)


def vertex_count(raw: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """One row ``vertices_estimate``: HyperLogLog++ over the ends of non-loop raw edges.

    Those ends are exactly the vertices of the simple graph, so repeats, loops and
    malformed lines cannot move the estimate, and no shuffle of edges is needed.
    """
    ends = raw.where(F.col("src") != F.col("dst")).select(F.explode(F.array("src", "dst")).alias("x"))
    return ends.agg(F.approx_count_distinct("x", relative_sd).cast("double").alias("vertices_estimate"))


def degree_quantiles(degree_table: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                     accuracy: int = 10_000) -> DataFrame:
    """``(quantile, degree)``: approximate percentiles with rank error 1/accuracy."""
    arr = degree_table.agg(F.percentile_approx("degree", list(qs), accuracy).alias("d"))
    return arr.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("d").alias("degree"))).alias("z")
                      ).select(F.col("z.quantile").alias("quantile"), F.col("z.degree").cast("bigint").alias("degree"))


def heavy_hitters(degree_table: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``(vertex, degree_estimate)`` for vertices holding at least a ``phi`` share of slots.

    Degrees come from one keyed aggregate with map-side combine, so they are exact; the
    cut at (phi - eps/2) keeps every vertex above phi and none below phi - eps.
    """
    slots = degree_table.agg(F.sum("degree")).first()[0] or 0
    cut = (phi - eps / 2) * slots
    return (degree_table.where(F.col("degree") >= F.lit(cut))
            .select("vertex", F.col("degree").cast("double").alias("degree_estimate")))


def draw_wedges(lists: DataFrame, share: Column, seed: int = SEED) -> DataFrame:
    """``(mid, top)``: the ends of degree-ordered wedges drawn from adjacency lists ``(vertex, out)``.

    A vertex gives ``share`` of its wedges, rounded up or down at random so that the mean is right.
    Its wedges are cut into as many stretches as it gives, and one is drawn from each; with a share
    of 1 every wedge is drawn exactly once.
    """
    def uniform(*cols) -> Column:
        return (F.xxhash64(F.lit(seed), *cols).cast("double") + _SCALE) / (2 * _SCALE)

    d = F.size("out").cast("long")
    some = (lists.select("vertex", "out", d.alias("d"), F.expr("size(out) * (size(out) - 1L) div 2").alias("wedges"))
            .where("wedges > 0")
            .withColumn("draws", F.floor(F.col("wedges") * share + uniform("vertex"))).where("draws > 0")
            .withColumn("draw", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1))))
    place = F.floor((F.col("draw") + uniform("vertex", "draw")) * F.col("wedges") / F.col("draws"))
    some = some.withColumn("place", F.least(place, F.col("wedges") - 1))
    # Places 0 to d - 1 pair every neighbour with the next one, the following d with the next but one, and so on.
    one = F.col("place") % F.col("d")
    other = (one + F.expr("place div d") + 1) % F.col("d")
    return some.select(F.get("out", F.least(one, other).cast("int")).alias("mid"),
                       F.get("out", F.greatest(one, other).cast("int")).alias("top"))


def triangle_estimate(edges: DataFrame, degree_table: DataFrame | None = None,
                      wedges: int = 1_000_000, seed: int = SEED) -> DataFrame:
    """One row ``triangles_estimate``: closed wedges among about ``wedges`` drawn ones, scaled.

    Every triangle closes exactly one degree-ordered wedge, at its lowest-ranked corner, and all
    wedges are as likely to be drawn, so the estimate is unbiased.  Its relative error is about
    ``sqrt((1 - c) / (c * wedges))`` where a share c of the wedges is closed, whatever the size of
    the graph; one that has no more wedges than are to be drawn is counted exactly.
    """
    oriented = _cut(oriented_edges(edges, degree_table, keep_degree=True))
    total = wedge_count(oriented).first().wedges
    share = min(1.0, wedges / max(total, 1))
    drawn = draw_wedges(ranked_lists(oriented), F.lit(share), seed)
    closed = drawn.join(oriented.select(F.col("src").alias("mid"), F.col("dst").alias("top")), ["mid", "top"])
    return closed.agg((F.count(F.lit(1)) / F.lit(share)).alias("triangles_estimate"))


def vertex_triangle_estimate(edges: DataFrame, p: float = 0.5,
                             degree_table: DataFrame | None = None) -> DataFrame:
    """``(vertex, triangles_estimate)``: per-vertex triangles from sampled oriented edges."""
    sets = closing_sets(edges, degree_table).where(keep(p, F.col("low"), F.col("mid")))
    n = F.size("tops").cast("double")
    credits = F.concat(
        F.array(F.struct(F.col("low").alias("vertex"), n.alias("t")),
                F.struct(F.col("mid").alias("vertex"), n.alias("t"))),
        F.transform("tops", lambda x: F.struct(x.alias("vertex"), F.lit(1.0).alias("t"))))
    return (sets.select(F.explode(credits).alias("c"))
            .groupBy(F.col("c.vertex").alias("vertex"))
            .agg((F.sum("c.t") / F.lit(p)).alias("triangles_estimate")))


def average_clustering_estimate(edges: DataFrame, p: float = 0.95, seed: int = SEED) -> DataFrame:
    """One row ``average_estimate``: mean local clustering over sampled vertices.

    Vertices are kept by a seeded hash; triangle credits are filtered to sampled
    vertices before their shuffle; degree-1 vertices count as 0.
    """
    deg = degrees(edges)
    sets = closing_sets(edges, deg)
    size = F.size("tops").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("low").alias("vertex"), size.alias("t")),
                F.struct(F.col("mid").alias("vertex"), size.alias("t"))),
        F.transform("tops", lambda x: F.struct(x.alias("vertex"), F.lit(1).cast("bigint").alias("t"))))
    t = (sets.select(F.explode(credits).alias("c")).where(keep(p, F.col("c.vertex"), seed=seed))
         .groupBy(F.col("c.vertex").alias("vertex")).agg(F.sum("c.t").alias("triangles")))
    sampled = deg.where(keep(p, F.col("vertex"), seed=seed)).join(t, "vertex", "left")
    c = F.coalesce(coefficient(F.coalesce(F.col("triangles"), F.lit(0)), F.col("degree")), F.lit(0.0))
    return sampled.agg(F.avg(c).alias("average_estimate"))
