"""Small graphs with known answers, built as Edges DataFrames."""

from __future__ import annotations

# The kite: degree ties, an edge that degree order reverses, an open wedge with two
# centres and vertices in no triangle.
KITE = [(1, 2), (1, 3), (1, 6), (1, 7), (2, 3), (2, 4), (3, 4), (4, 5)]


def complete(n):
    return [(a, b) for a in range(n) for b in range(a + 1, n)]


def star(n):
    return [(0, i) for i in range(1, n + 1)]


def cycle(n):
    return [(min(i, (i + 1) % n), max(i, (i + 1) % n)) for i in range(n)]


def wheel(n):
    return [(0, i) for i in range(1, n + 1)] + [
        (min(i, i % n + 1), max(i, i % n + 1)) for i in range(1, n + 1)]


def edges_df(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "u bigint, v bigint")


def raw_df(spark, pairs):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                 "line_id bigint, src bigint, dst bigint")
