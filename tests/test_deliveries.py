"""Stored graph metrics after new edges, against counts made from scratch."""

from __future__ import annotations

import itertools
import random

from graphs import edges_df
from knitgraph.plans.deliveries import add_edges, changed_vertices, clustering_after_new_file, read_metrics, store_graph


def count(pairs):
    """``{vertex: (degree, triangles)}`` by looking at every pair of neighbours."""
    near = {}
    for u, v in pairs:
        near.setdefault(u, set()).add(v)
        near.setdefault(v, set()).add(u)
    return {x: (len(n), sum(b in near[a] for a, b in itertools.combinations(n, 2))) for x, n in near.items()}


def stored(spark, path):
    return {r.vertex: (r.degree, r.triangles) for r in read_metrics(spark, path).collect()}


def test_updates_equal_a_recount(spark, tmp_path):
    rnd = random.Random(3)
    pairs = sorted({tuple(sorted(rnd.sample(range(16), 2))) for _ in range(70)} | {(0, i) for i in range(1, 30)})
    rnd.shuffle(pairs)
    parts, have = [pairs[:40], pairs[30:60], pairs[60:]], set(pairs[:40])
    store_graph(edges_df(spark, parts[0]), f"{tmp_path}/0")
    for n, part in enumerate(parts[1:], 1):
        add_edges(edges_df(spark, part), f"{tmp_path}/{n - 1}", f"{tmp_path}/{n}")
        have |= set(part)
        assert stored(spark, f"{tmp_path}/{n}") == count(have)
    add_edges(edges_df(spark, parts[2]), f"{tmp_path}/2", f"{tmp_path}/3")
    assert changed_vertices(read_metrics(spark, f"{tmp_path}/2"), read_metrics(spark, f"{tmp_path}/3")).count() == 0


def test_changes_by_the_newest_file(spark, tmp_path):
    lines = [(1, "a.txt", 1, "1 2"), (2, "a.txt", 2, "2 3"), (3, "a.txt", 3, "2 4"), (4, "b.txt", 1, "3 1"),
             (5, "b.txt", 2, "2 1"), (6, "b.txt", 3, "4 4"), (7, "b.txt", 4, "# 8 9")]
    schema = "line_id bigint, file string, line_no bigint, line string"

    def changes(rows, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/edge_lines.parquet")
        return sorted(map(tuple, clustering_after_new_file(spark, f"{tmp_path}/{name}").collect()))

    assert changes(lines, "two") == [(1, 1, 2, 0, 1, None, 1.0), (2, 3, 3, 0, 1, 0.0, 1 / 3), (3, 1, 2, 0, 1, None, 1.0)]
    assert changes(lines[:1], "one") == [(1, 0, 1, 0, 0, None, None), (2, 0, 1, 0, 0, None, None)]
    assert changes([], "none") == []
