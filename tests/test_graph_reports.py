"""Directed components, egonets, communities and the file-to-file chain against brute force."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.errors import AnalysisException

from graphs import KITE, complete, cycle, edges_df, star
from knitgraph.operators.neighborhoods import community_quality, egonet_anomalies
from knitgraph.operators.reachability import strongly_connected_components
from knitgraph.plans.rebuild import read_outputs, rebuild_outputs


def reachable(arcs, start):
    seen, stack = {start}, [start]
    while stack:
        for b in arcs[stack.pop()]:
            if b not in seen:
                seen.add(b)
                stack.append(b)
    return seen


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components_match_reachability(spark, seed):
    rnd = random.Random(seed)
    pairs = {(rnd.randrange(-9, 30), rnd.randrange(-9, 30)) for _ in range(48)} | {(50, 51), (51, 52), (52, 50), (52, 53), (53, 54)}
    arcs = collections.defaultdict(set)
    for a, b in pairs:
        arcs[a].add(b)
    ends = {x for a, b in pairs if a != b for x in (a, b)}
    reach = {x: reachable(arcs, x) for x in ends}
    expected = {x: min(y for y in reach[x] if x in reach.get(y, ())) for x in ends}
    found = strongly_connected_components(spark.createDataFrame(sorted(pairs), "src bigint, dst bigint")).collect()
    assert len(found) == len(ends) and dict(map(tuple, found)) == expected


def test_strong_components_without_a_cycle(spark):
    chain = spark.createDataFrame([(1, 2), (2, 3), (5, 5)], "src bigint, dst bigint")
    assert sorted(map(tuple, strongly_connected_components(chain).collect())) == [(1, 1), (2, 2), (3, 3)]
    assert strongly_connected_components(chain.limit(0)).count() == 0


def test_egonets_stand_out_from_the_trend(spark):
    pairs = complete(6) + [(100, 100 + i) for i in range(1, 6)] + KITE
    rows = {r.vertex: r for r in egonet_anomalies(edges_df(spark, pairs)).collect()}
    near = collections.defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    for x, row in rows.items():
        around = near[x] | {x}
        assert row.degree == len(near[x]) and row.egonet_edges == len({p for p in pairs if p[0] in around and p[1] in around})
    assert abs(sum(math.log(r.ratio) for r in rows.values())) < 1e-9
    assert rows[100].ratio < 1 < rows[0].ratio
    assert all(r.ratio == pytest.approx(1) for r in egonet_anomalies(edges_df(spark, cycle(5))).collect())
    assert egonet_anomalies(edges_df(spark, star(2)).limit(0)).count() == 0


def test_community_quality(spark):
    pairs = complete(4) + [(3, 10), (10, 11), (10, 12), (11, 12)]
    labels = spark.createDataFrame([(x, 0) for x in range(4)] + [(x, 12) for x in (10, 11, 12)], "vertex bigint, label bigint")
    found = {r.community: r for r in community_quality(edges_df(spark, pairs), labels).collect()}
    assert tuple(found[0])[1:4] == (4, 6, 1) and tuple(found[12])[1:4] == (3, 3, 1)
    assert found[0].conductance == found[12].conductance == pytest.approx(1 / 7)
    assert found[0].modularity == pytest.approx(6 / 10 - (13 / 20) ** 2)
    alone = community_quality(edges_df(spark, complete(3)), labels.where("vertex < 3")).collect()
    assert [(r.conductance, r.modularity) for r in alone] == [(None, 0.0)]


def test_chain_writes_every_output(spark, tmp_path):
    text = ["# made up for this test", "1 2", "2\t1", "2 3", "3 1", "3 4", "4 4", "oops", ""]
    lines = spark.createDataFrame([(i, "a.txt", i + 1, t) for i, t in enumerate(text)],
                                  "line_id bigint, file string, line_no bigint, line string")
    out = str(tmp_path / "out")
    rebuild_outputs(lines, out)
    found = collections.defaultdict(list)
    for row in read_outputs(spark, out).collect():
        found[row.output].append(row.line)
    assert sorted(found["edges"]) == ["1\t2", "1\t3", "2\t3", "3\t4"]
    assert sorted(found["degrees"]) == ["1\t2", "2\t2", "3\t3", "4\t1"]
    assert sorted(found["triangles"]) == ["1\t1", "2\t1", "3\t1"]
    assert found["coefficients"] == ["1\t1.0", "2\t1.0", "3\t0.3333333333333333"]
    assert [q.split("\t")[0] for q in found["quarantine"]] == ["7"]
    assert sorted(found["totals"]) == ["edges\t4", "triangles\t1", "wedges\t1"]

    with pytest.raises(AnalysisException):
        rebuild_outputs(lines, out)
    before = sorted(map(tuple, read_outputs(spark, out).collect()))
    rebuild_outputs(lines, out, mode="overwrite")
    assert sorted(map(tuple, read_outputs(spark, out).collect())) == before
    rebuild_outputs(lines.limit(0), out, mode="overwrite")
    assert sorted(r.line for r in read_outputs(spark, out).collect()) == ["edges\t0", "triangles\t0", "wedges\t0"]
