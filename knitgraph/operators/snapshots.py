"""Edge and triangle totals of a changing graph, day by day.

The graph isn't built anew for every day.  Triangles are listed once, over all pairs that were
ever present; each then counts from the day its last edge came until the day its first edge went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knitgraph.operators.triangles import list_triangles


def triangle_spans(spans: DataFrame) -> DataFrame:
    """``(start, end)`` of every stretch of days on which all three edges of a triangle were present.

    ``spans`` holds ``(u, v, start, end)``; stretches of one pair don't overlap.
    """
    found = list_triangles(spans.select("u", "v").distinct()).select(
        F.col("center").alias("a"), F.col("u").alias("b"), F.col("v").alias("c"),
        F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end"))  # open on both sides
    for x, y in (("a", "b"), ("a", "c"), ("b", "c")):
        side = spans.select(F.col("u").alias(x), F.col("v").alias(y), F.col("start").alias("from"), F.col("end").alias("to"))
        found = (found.join(side, [x, y])
                 .select("a", "b", "c", F.greatest("start", "from").alias("start"), F.least("end", "to").alias("end"))
                 .where(F.col("start") <= F.col("end")))
    return found.select("start", "end")


def _changes(spans: DataFrame, name: str) -> DataFrame:
    """``(day, name)``: by how much the number of stretches that hold a day differs from the day before."""
    return (spans.select(F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("step")))))
        .groupBy("day").agg(F.sum("step").alias(name)))


def daily_totals(spans: DataFrame, days: DataFrame) -> DataFrame:
    """``(day, edges, triangles)`` for each of ``days``, which must hold every day from the first start on."""
    # Only one row per day is left here.
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = (days.join(_changes(spans, "edges"), "day", "left")
               .join(_changes(triangle_spans(spans), "triangles"), "day", "left"))
    return changes.select("day", *[F.coalesce(F.sum(name).over(until), F.lit(0)).cast("bigint").alias(name)
                                   for name in ("edges", "triangles")])
