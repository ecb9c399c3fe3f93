"""Operators on small graphs with answers known by hand or in closed form."""

from __future__ import annotations

from math import comb

import pytest

from graphs import KITE, complete, edges_df, raw_df, wheel
from knitgraph.operators import clustering as C
from knitgraph.operators import degrees as D
from knitgraph.operators import triangles as TR
from knitgraph.operators.edges import simplify_graph


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def kite(spark):
    return edges_df(spark, KITE)


def test_kite_degrees(kite):
    assert rows(D.degrees(kite)) == [(1, 4), (2, 3), (3, 3), (4, 3), (5, 1), (6, 1), (7, 1)]


def test_kite_orientation_breaks_ties_by_id(kite):
    assert rows(D.oriented_edges(kite)) == [(2, 1), (2, 3), (2, 4), (3, 1), (3, 4), (5, 4), (6, 1), (7, 1)]


def test_kite_clustering(kite):
    deg = D.degrees(kite)
    got = dict(rows(C.local_clustering(TR.vertex_triangles(kite, deg), deg)))
    assert got == pytest.approx({1: 1 / 6, 2: 2 / 3, 3: 2 / 3, 4: 1 / 3})
    zeros = {r.vertex: r.coefficient for r in
             C.local_clustering(TR.vertex_triangles(kite, deg), deg, include_zero=True).collect()}
    assert zeros[5] is None and zeros[6] is None and zeros[7] is None


def test_kite_support(kite):
    got = dict(((u, v), s) for u, v, s in rows(TR.edge_support(kite)))
    assert got[(2, 3)] == 2 and got[(1, 6)] == 0 and sum(got.values()) == 6


@pytest.mark.parametrize("n", [3, 4, 6])
def test_complete(spark, n):
    g = edges_df(spark, complete(n))
    assert TR.triangle_total(g).first().triangles == comb(n, 3)
    deg = D.degrees(g)
    coeffs = [r.coefficient for r in C.local_clustering(TR.vertex_triangles(g, deg), deg).collect()]
    assert coeffs == [1.0] * n


def test_wheel(spark):
    n = 6
    g = edges_df(spark, wheel(n))
    deg = D.degrees(g)
    got = dict(rows(C.local_clustering(TR.vertex_triangles(g, deg), deg)))
    assert TR.triangle_total(g).first().triangles == n
    assert got[0] == pytest.approx(2 / (n - 1))
    assert all(got[i] == pytest.approx(2 / 3) for i in range(1, n + 1))


def test_empty_graph_totals_are_zero(spark):
    g = edges_df(spark, [])
    assert TR.triangle_total(g).first().triangles == 0
    assert D.edge_count(D.degrees(g)).first().edges == 0
    assert D.wedge_count(D.oriented_edges(g)).first().wedges == 0


def test_regressions(spark):
    # A leading loop leaks nothing.
    assert rows(simplify_graph(raw_df(spark, [(5, 5), (1, 2)]))) == [(1, 2)]
    # -1 and 0 are ordinary ids: one real triangle, no false one.
    g = simplify_graph(raw_df(spark, [(-1, 1), (-1, 2), (1, 2)]))
    assert rows(TR.list_triangles(g)) == [(1, 2, -1)]
    g = simplify_graph(raw_df(spark, [(-1, 1), (-1, 2), (0, 1), (0, 2)]))
    assert TR.list_triangles(g).count() == 0
    # Repeated and reversed edges and loops add nothing.
    g = simplify_graph(raw_df(spark, [(1, 2), (2, 1), (1, 3), (2, 3), (3, 2), (1, 1)]))
    assert rows(TR.list_triangles(g)) == [(2, 3, 1)]


def test_per_key_graphs_count_independently(spark):
    both = spark.createDataFrame(
        [(1, u, v) for u, v in complete(4)] + [(2, u, v) for u, v in KITE], "day int, u bigint, v bigint")
    got = dict(rows(TR.triangle_total(both, by=("day",))))
    assert got == {1: 4, 2: 2}
