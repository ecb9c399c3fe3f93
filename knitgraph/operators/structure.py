"""Iterative structure of the undirected graph: components, cores, trusses, ranks, hops
and communities.

Each algorithm is a loop of joins and keyed aggregates.  Every round is cut from its
lineage with a reliable ``checkpoint()`` into the session's shared folder, so a lost
executor costs one round, never a replay of the whole history.  Loops stop on an exact
test (no change), never on a fixed round cap, except label propagation whose rule
fixes the number of rounds.  A hub vertex is a skewed join key that adaptive execution
splits; its neighbours are never collected into one list.
"""

from __future__ import annotations

from math import cos, pi

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knitgraph.operators.degrees import degrees
from knitgraph.operators.edges import both_directions
from knitgraph.session import work_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _neighbor_lists(arcs: DataFrame, degree_table: DataFrame, length: int = 512) -> DataFrame:
    """``(x, degree, ys)``: the arcs of each vertex in lists of about ``length``, many for a hub.

    A round that joins on ``x`` then moves and sorts a row per list, not one per arc.
    """
    part = F.pmod(F.xxhash64("y"), F.ceil(F.col("degree") / length))
    return (arcs.join(degree_table.withColumnRenamed("vertex", "x"), "x")
            .groupBy("x", "degree", part.alias("part")).agg(F.collect_list("y").alias("ys")).drop("part"))


def _same_pairs(a: DataFrame, b: DataFrame, cols: list[str]) -> bool:
    """True when two duplicate-free tables hold the same rows."""
    if a.count() != b.count():
        return False
    return a.join(b, cols, "left_anti").isEmpty()


# ---------------------------------------------------------------- components


def _with_smallest(arcs: DataFrame, busy: int | None) -> DataFrame:
    """``(x, y, m)``: arcs with the smallest ``y`` of their ``x``.

    In the end a component is a star, and all its arcs have one ``x``.  The few ``x`` with more than
    ``busy`` arcs are therefore looked up where the arcs are.  With None there are no such ``x``.
    """
    found = arcs.groupBy("x").agg(F.min("y").alias("m"), F.count(F.lit(1)).alias("n"))
    if busy is None:
        return arcs.join(found.drop("n"), "x")
    hubs = F.broadcast(found.where(F.col("n") > busy).drop("n"))
    others = found.where(F.col("n") <= busy).drop("n").hint("merge")
    return (arcs.join(hubs, "x").select("x", "y", "m")
            .unionByName(arcs.join(hubs, "x", "left_anti").join(others, "x").select("x", "y", "m")))


def _large_star(e: DataFrame, busy: int | None = None) -> DataFrame:
    arcs = both_directions(e.select(F.col("a").alias("u"), F.col("b").alias("v")))
    return (_with_smallest(arcs, busy).where(F.col("y") > F.col("x"))
            .select(F.least("m", "x").alias("a"), F.col("y").alias("b")).distinct())


def _small_star(e: DataFrame, busy: int | None = None) -> DataFrame:
    joined = _with_smallest(e.select(F.col("b").alias("x"), F.col("a").alias("y")), busy)  # y < x
    # The smallest neighbour itself is linked to x, all others to the smallest.
    return joined.select(F.col("m").alias("a"), F.when(F.col("y") == F.col("m"), F.col("x")).otherwise(F.col("y")).alias("b")).distinct()


def connected_components(edges: DataFrame, busy: int = 100_000) -> DataFrame:
    """``(vertex, component)``: component named by its smallest vertex id.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest vertex in O(log^2 n) rounds.  The edges of a
    vertex with more than ``busy`` of them stay in many tasks.
    """
    e = _cut(edges.select(F.col("u").alias("a"), F.col("v").alias("b")).distinct())
    while True:
        if e.count() > busy:
            nxt = _cut(_small_star(_cut(_large_star(e, busy)), busy))
        else:
            nxt = _cut(_small_star(_large_star(e)))
        if _same_pairs(nxt, e, ["a", "b"]):
            break
        e = nxt
    labels = e.select(F.col("b").alias("vertex"), F.col("a").alias("component")).unionByName(
        e.select(F.col("a").alias("vertex"), F.col("a").alias("component")))
    return labels.groupBy("vertex").agg(F.min("component").alias("component"))


def component_sizes(edges: DataFrame, components: DataFrame) -> DataFrame:
    """``(component, vertices, edges)`` per component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    # Edges are counted by vertex first: a hub's would all meet in one task of the join.
    inside = (edges.groupBy(F.col("u").alias("vertex")).agg(F.count(F.lit(1)).alias("n"))
              .join(components, "vertex").groupBy("component").agg(F.sum("n").alias("edges")))
    return (sizes.join(inside, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")))


# ---------------------------------------------------------------- h-index iterations


def _h_index(values: DataFrame, key: list[str]) -> DataFrame:
    """Per key: the largest h with at least h values >= h (``values`` has column val).

    Values are first counted per (key, val) with map-side combine, so a key's window
    holds one row per distinct value, never one per neighbour.
    """
    counts = values.groupBy(*key, "val").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy(*key).orderBy(F.col("val").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.select(*key, F.least("val", F.sum("n").over(w)).alias("h"))
            .groupBy(*key).agg(F.max("h").alias("h")))


def core_numbers(edges: DataFrame, rounds_per_check: int = 5) -> DataFrame:
    """``(vertex, core)``: the deepest k-core holding each vertex.

    Starts from degrees and repeatedly lowers each estimate to the h-index of its
    neighbours' estimates (Montresor et al., 2013) until nothing changes.  Estimates never
    rise, so an equal sum after ``rounds_per_check`` rounds says that none has changed.
    """
    deg = _cut(degrees(edges))
    lists = _cut(_neighbor_lists(both_directions(edges), deg).select("x", "ys").repartition("x"))
    est, last = deg.select("vertex", F.col("degree").alias("core")), None
    while True:
        for _ in range(rounds_per_check):
            vals = (lists.join(est.withColumnRenamed("vertex", "x"), "x")
                    .select(F.explode("ys").alias("vertex"), F.col("core").alias("val")).repartition("vertex"))
            est = _h_index(vals, ["vertex"]).withColumnRenamed("h", "core")
        est = _cut(est)
        total = est.agg(F.sum("core")).first()[0]
        if total == last:
            return est
        last = total


def truss_numbers(edges: DataFrame, triangles: DataFrame) -> DataFrame:
    """``(u, v, truss)``: the densest k-truss holding each edge (2 for no triangle).

    ``triangles`` lists each triangle of ``edges`` once as (u, v, center) in id order.  Each
    edge's estimate starts at its support and drops to the h-index, over its triangles, of the
    smaller estimate of the triangle's other two edges, until nothing changes; truss is
    the fixed point plus 2.  Edges are numbered, so that a triangle is a row of three numbers.
    Estimates never rise: an equal sum says that none has changed.
    """
    numbered = _cut(edges.select("u", "v").distinct().withColumn("e", F.monotonically_increasing_id()))
    sides = triangles.select(F.col("center").alias("a"), F.col("u").alias("b"), F.col("v").alias("c"))
    for x, y, name in (("a", "b", "ab"), ("a", "c", "ac"), ("b", "c", "bc")):
        sides = sides.join(numbered.select(F.col("u").alias(x), F.col("v").alias(y), F.col("e").alias(name)), [x, y])
    sides = _cut(sides.select("ab", "ac", "bc"))
    est = _cut(sides.select(F.explode(F.array("ab", "ac", "bc")).alias("e")).groupBy("e").agg(F.count(F.lit(1)).alias("k")))
    last = None
    while True:
        total = est.agg(F.sum("k")).first()[0]
        if total == last:
            break
        last, known = total, sides
        for name in ("ab", "ac", "bc"):
            known = known.join(est.select(F.col("e").alias(name), F.col("k").alias(f"k_{name}")), name)
        vals = known.select(F.inline(F.array(*[
            F.struct(F.col(e).alias("e"), F.least(f"k_{f}", f"k_{g}").alias("val"))
            for e, f, g in (("ab", "ac", "bc"), ("ac", "ab", "bc"), ("bc", "ab", "ac"))])))
        est = _cut(_h_index(vals, ["e"]).withColumnRenamed("h", "k"))
    per_edge = numbered.join(est, "e").select("u", "v", "k")
    return (edges.select("u", "v").join(per_edge, ["u", "v"], "left")
            .select("u", "v", (F.coalesce("k", F.lit(0)) + 2).cast("bigint").alias("truss")))


# ---------------------------------------------------------------- ranks and hops


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             rounds_per_check: int = 5) -> DataFrame:
    """``(vertex, rank)``: PageRank of the undirected graph, ranks summing to 1.

    Starts from the degree distribution (the exact answer without teleport).  On an undirected
    graph errors fade evenly, without turning, so steps of Chebyshev's lengths instead of 1 need
    far fewer rounds.  After each set of ``rounds_per_check`` steps the ranks are checkpointed
    and compared with the previous checkpoint; the loop stops when no rank moved by more than
    ``tol`` relative over those rounds, which bounds the remaining error by about
    tol * damping / (1 - damping).
    """
    deg = _cut(degrees(edges))
    n = deg.count()
    if n == 0:
        return deg.select("vertex", F.lit(0.0).alias("rank"))
    two_m = float(deg.agg(F.sum("degree")).first()[0])
    # Every vertex is in a list of its own, by which it keeps a part of its rank.
    itself = deg.select(F.col("vertex").alias("x"), F.col("vertex").alias("y"))
    lists = _cut(_neighbor_lists(both_directions(edges).unionByName(itself), deg))
    rank = _cut(deg.select("vertex", (F.col("degree") / F.lit(two_m)).alias("rank")))
    base = (1.0 - damping) / n
    steps = [1 / (1 - damping * cos(pi * (i + 0.5) / rounds_per_check)) for i in range(rounds_per_check)]
    while True:
        nxt = rank
        for step in steps:
            passed = lists.join(nxt.withColumnRenamed("vertex", "x"), "x").select(
                "x", F.explode("ys").alias("vertex"), (F.lit(1 - step) * F.col("rank")).alias("kept"),
                (F.lit(step * damping) * F.col("rank") / F.col("degree")).alias("given"))
            nxt = (passed.groupBy("vertex").agg(F.sum(F.when(F.col("x") == F.col("vertex"), F.col("kept")).otherwise(F.col("given"))).alias("s"))
                   .select("vertex", (F.lit(step * base) + F.col("s")).alias("rank")))
        nxt = _cut(nxt)
        change = (nxt.join(rank.withColumnRenamed("rank", "old"), "vertex")
                  .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
        rank = nxt
        if change is None or change < tol:
            return rank


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """``(vertex, hops)``: breadth-first distance from ``source`` to every reachable vertex."""
    spark = edges.sparkSession
    arcs = _cut(both_directions(edges))
    visited = _cut(spark.range(1).select(F.lit(source).cast("bigint").alias("vertex"),
                                         F.lit(0).cast("bigint").alias("hops")))
    frontier = visited
    k = 0
    while True:
        k += 1
        reached = (frontier.select(F.col("vertex").alias("x")).join(arcs, "x")
                   .select(F.col("y").alias("vertex")).distinct()
                   .join(visited, "vertex", "left_anti"))
        frontier = _cut(reached.select("vertex", F.lit(k).cast("bigint").alias("hops")))
        if frontier.isEmpty():
            return visited
        visited = _cut(visited.unionByName(frontier))


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``(vertex, label)`` after ``rounds`` synchronous rounds of label propagation.

    Each round every vertex takes the label most common among its neighbours, ties to
    the smallest label; its own label does not vote.
    """
    deg = _cut(degrees(edges))
    lists = _cut(_neighbor_lists(both_directions(edges), deg))
    labels = deg.select("vertex", F.col("vertex").alias("label"))
    for _ in range(rounds):
        votes = (lists.join(labels.withColumnRenamed("vertex", "x"), "x")
                 .select(F.explode("ys").alias("vertex"), "label")
                 .groupBy("vertex", "label").agg(F.count(F.lit(1)).alias("n")))
        best = votes.groupBy("vertex").agg(F.min(F.struct((-F.col("n")).alias("neg"), "label")).alias("b"))
        labels = _cut(best.select("vertex", F.col("b.label").alias("label")))
    return labels
