"""Iterative structure operators against brute force on a small random graph."""

from __future__ import annotations

import collections
import random

import pytest

from graphs import edges_df
from knitgraph.operators import structure as ST
from knitgraph.operators.triangles import list_triangles


@pytest.fixture(scope="module")
def graph(spark):
    rnd = random.Random(11)
    pairs = set()
    for _ in range(90):
        a, b = rnd.randrange(-5, 40), rnd.randrange(-5, 40)
        if a != b:
            pairs.add((min(a, b), max(a, b)))
    # A separate small component and a dense clique.
    pairs |= {(100, 101), (101, 102)}
    pairs |= {(a, b) for a in range(50, 56) for b in range(a + 1, 56)}
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    return edges_df(spark, pairs), pairs, adj


def test_components(graph):
    g, _, adj = graph
    comp = {}
    for s in adj:
        if s in comp:
            continue
        seen, stack = {s}, [s]
        while stack:
            for y in adj[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    got = {r.vertex: r.component for r in ST.connected_components(g).collect()}
    assert got == comp
    sizes = {r.component: (r.vertices, r.edges) for r in ST.component_sizes(g, ST.connected_components(g)).collect()}
    assert sizes[100] == (3, 2)


def test_cores(graph):
    g, _, adj = graph
    deg = {x: len(adj[x]) for x in adj}
    alive, core, k = set(adj), {}, 0
    while alive:
        k = max(k, min(deg[x] for x in alive))
        queue = [x for x in alive if deg[x] <= k]
        while queue:
            x = queue.pop()
            if x not in alive:
                continue
            alive.discard(x)
            core[x] = k
            for y in adj[x]:
                if y in alive:
                    deg[y] -= 1
                    if deg[y] <= k:
                        queue.append(y)
    assert {r.vertex: r.core for r in ST.core_numbers(g).collect()} == core


def test_trusses(graph):
    g, pairs, adj = graph
    live = {x: set(adj[x]) for x in adj}
    sup = {(a, b): len(live[a] & live[b]) for a, b in pairs}
    alive, truss, k = set(pairs), {}, 0
    while alive:
        k = max(k, min(sup[e] for e in alive))
        queue = [e for e in alive if sup[e] <= k]
        while queue:
            e = queue.pop()
            if e not in alive:
                continue
            alive.discard(e)
            truss[e] = k + 2
            a, b = e
            for w in live[a] & live[b]:
                for f in ((min(a, w), max(a, w)), (min(b, w), max(b, w))):
                    if f in alive:
                        sup[f] -= 1
                        if sup[f] <= k:
                            queue.append(f)
            live[a].discard(b)
            live[b].discard(a)
    got = {(r.u, r.v): r.truss for r in ST.truss_numbers(g, list_triangles(g)).collect()}
    assert got == truss


def test_pagerank(graph):
    g, _, adj = graph
    n = len(adj)
    r = {x: 1 / n for x in adj}
    for _ in range(400):
        r = {x: 0.15 / n + 0.85 * sum(r[y] / len(adj[y]) for y in adj[x]) for x in adj}
    got = {q.vertex: q.rank for q in ST.pagerank(g).collect()}
    assert max(abs(got[x] - r[x]) / r[x] for x in r) < 1e-6
    assert sum(got.values()) == pytest.approx(1.0)


def test_hops_and_labels(graph):
    g, _, adj = graph
    src = min(adj, key=lambda x: (-len(adj[x]), x))
    dist, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    assert {r.vertex: r.hops for r in ST.hop_distances(g, src).collect()} == dist
    lab = {x: x for x in adj}
    for _ in range(10):
        new = {}
        for x in adj:
            c = collections.Counter(lab[y] for y in adj[x])
            top = max(c.values())
            new[x] = min(v for v, k in c.items() if k == top)
        lab = new
    assert {r.vertex: r.label for r in ST.label_propagation(g, 10).collect()} == lab


def test_core_numbers_of_a_long_path_take_few_jobs(spark, monkeypatch):
    cuts, cut = [], ST._cut
    monkeypatch.setattr(ST, "_cut", lambda df: cuts.append(1) or cut(df))
    cores = ST.core_numbers(edges_df(spark, [(i, i + 1) for i in range(40)])).collect()
    assert sorted(cores) == [(i, 1) for i in range(41)]
    assert len(cuts) <= 10


def test_a_truss_round_reads_one_narrow_row_per_triangle(spark, monkeypatch):
    tables, cut = [], ST._cut
    monkeypatch.setattr(ST, "_cut", lambda df: tables.append(cut(df)) or tables[-1])
    g = edges_df(spark, [(a, b) for a in range(6) for b in range(a + 1, 6)] + [(5, 6)])
    found = {(r.u, r.v): r.truss for r in ST.truss_numbers(g, list_triangles(g)).collect()}
    assert found == {(a, b): 6 for a in range(6) for b in range(a + 1, 6)} | {(5, 6): 2}
    assert max(t.count() for t in tables) == 20
