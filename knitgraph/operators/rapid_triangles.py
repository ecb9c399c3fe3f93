"""Triangles whose three edges started within a short time, in the order of their starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.degrees import oriented_edges
from knitgraph.operators.structure import _cut


def rapid_triangles(starts: DataFrame, within_seconds: int) -> DataFrame:
    """``(u, v, w, opened_at, closed_at, introducer, first_contact)``, one row per triangle u < v < w.

    ``starts`` holds every edge once as ``(u, v, start)``; a start is an event time and an event id,
    which settles equal times.  The introducer was linked to both others before they were linked to
    each other, first to ``first_contact``.  Two edges out of a triangle's lowest-ranked corner are
    joined only if they started close enough to each other, so wedges that took too long are never
    built, and degree order keeps hubs from having many.
    """
    # Read several times below: starts are worked out from all events.
    starts = _cut(starts.select("u", "v", "start"))
    limit = within_seconds * 1_000_000

    def micros(start: Column) -> Column:
        return F.unix_micros(start["event_time"])

    oriented = oriented_edges(starts, keep_degree=True).select(
        "src", "dst", F.struct("dst_degree", "dst").alias("rank"),
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
    edges = _cut(oriented.join(starts, ["u", "v"]).select("src", "dst", "rank", "start"))
    near = edges.select(F.col("src").alias("low"), F.col("dst").alias("mid"), F.col("rank").alias("mid_rank"),
                        F.col("start").alias("to_mid"))
    far = edges.select(F.col("src").alias("low"), F.col("dst").alias("top"), F.col("rank").alias("top_rank"),
                       F.col("start").alias("to_top"))
    wedges = near.join(far, "low").where(
        (F.col("mid_rank") < F.col("top_rank"))
        & F.abs(micros(F.col("to_mid")) - micros(F.col("to_top"))).between(0, limit))
    closing = edges.select(F.col("src").alias("mid"), F.col("dst").alias("top"), F.col("start").alias("across"))
    # Each edge is known by the corner that it leaves out.
    steps = F.array_sort(F.array(*[F.struct(F.col(start).alias("start"), F.col(out).alias("left_out"))
                                   for start, out in (("to_mid", "top"), ("to_top", "mid"), ("across", "low"))]))
    corners = F.array_sort(F.array("low", "mid", "top"))
    timed = wedges.join(closing, ["mid", "top"]).select(corners.alias("corners"), steps.alias("steps"))
    first, second, last = (F.col("steps")[i] for i in range(3))
    return timed.where(micros(last["start"]) - micros(first["start"]) <= limit).select(
        *[F.col("corners")[i].alias(name) for i, name in enumerate("uvw")],
        first["start"]["event_time"].alias("opened_at"), last["start"]["event_time"].alias("closed_at"),
        last["left_out"].alias("introducer"), second["left_out"].alias("first_contact"))
