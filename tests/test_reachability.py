"""Rounds over the arcs of a directed graph."""

from __future__ import annotations

from knitgraph.operators.reachability import _held_by


def test_held_arcs_stay_in_place_in_joins(spark, capsys):
    arcs = _held_by(spark.createDataFrame([(i, i + 1) for i in range(20)], "src long, dst long"), "src")
    changed = spark.createDataFrame([(3,), (7,)], "src long").hint("merge")
    joined = arcs.join(changed, "src")
    joined.explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1  # the vertices move, the arcs don't
    assert sorted(map(tuple, joined.collect())) == [(3, 4), (7, 8)]
    arcs.unpersist()
