"""What a round of the iterative algorithms costs: few rounds, few rows, no hub in one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphs import edges_df
from knitgraph.operators import structure as ST
from knitgraph.operators.degrees import degrees
from knitgraph.operators.edges import both_directions
from knitgraph.operators.triangles import closing_sets
from knitgraph.plans import edge_jobs


def test_ranks_settle_in_few_rounds(spark, monkeypatch):
    # A comb: every vertex of a path has a leaf, so ranks travel far.
    edges = edges_df(spark, [(i, i + 1) for i in range(60)] + [(i, i + 1000) for i in range(0, 61, 3)])
    cuts, cut = [], ST._cut
    monkeypatch.setattr(ST, "_cut", lambda df: cuts.append(df.columns) or cut(df))
    ranks = ST.pagerank(edges)
    assert ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1.0)
    assert cuts.count(["vertex", "rank"]) <= 9


def test_labels_pass_in_lists_that_a_hub_does_not_lengthen(spark, monkeypatch):
    hub = edges_df(spark, [(0, i) for i in range(1, 5001)] + [(1, 2)])
    cuts, cut = [], ST._cut
    monkeypatch.setattr(ST, "_cut", lambda df: cuts.append(cut(df)) or cuts[-1])
    assert ST.label_propagation(hub, rounds=1).where("vertex > 2 AND label = 0").count() == 4998
    lists = next(df for df in cuts if "ys" in df.columns)
    assert lists.agg(F.max(F.size("ys"))).first()[0] < 1024
    arcs = lists.select("x", F.explode("ys").alias("y"))
    assert arcs.count() == 10_002 and arcs.exceptAll(both_directions(hub)).isEmpty()
    assert lists.count() < degrees(hub).count() + 20


def test_neighbor_degrees_split_a_hub_over_tasks(spark, monkeypatch):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key) for key in settings}
    n = F.col("id")
    edges = spark.range(0, 200_000, 1, 16).select(
        F.when(n % 3 == 0, -1).otherwise(n).cast("bigint").alias("u"), (n + 1_000_000).alias("v"))
    monkeypatch.setattr(edge_jobs, "clean_graph", lambda *_: edges)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = edge_jobs.average_neighbor_degree(spark, "")
        rows = {r.vertex: (r.degree, r.neighbor_degree) for r in found.collect()}
        assert rows[-1] == (66_667, 1.0) and rows[1_000_000] == (1, 66_667.0)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lists_sent_along_edges_are_not_sorted(spark):
    edges = edges_df(spark, [(1, 2), (1, 3), (2, 3), (3, 4)])
    found = closing_sets(edges)
    assert [sorted([r.low, r.mid, *r.tops]) for r in found.collect()] == [[1, 2, 3]]
    assert "ShuffledHashJoin [mid" in _plan(found)


def test_the_arcs_of_a_star_stay_in_many_tasks(spark):
    star = spark.range(1, 1001, 1, 8).select(F.lit(0).cast("bigint").alias("x"), F.col("id").alias("y"))
    arcs = star.unionByName(spark.createDataFrame([(5, 9), (5, 7)], "x bigint, y bigint"))
    found = ST._with_smallest(arcs, busy=100)
    assert found.where("x = 0 AND m = 1").count() == 1000
    assert sorted(map(tuple, found.where("x = 5").collect())) == [(5, 7, 7), (5, 9, 7)]
    assert found.where("x = 0").select(F.spark_partition_id()).distinct().count() == 8


def test_components_are_the_same_with_busy_vertices(spark):
    pairs = [(7, i) for i in range(20, 60)] + [(i, i + 1) for i in range(100, 130)] + [(3, 59), (-5, 115), (200, 201)]
    found = dict(ST.connected_components(edges_df(spark, pairs), busy=10).collect())
    assert found == {v: 3 if v < 100 and v >= 0 else 200 if v >= 200 else -5 for pair in pairs for v in pair}
