"""Estimate accuracy, file hand-off modes and plan shape."""

from __future__ import annotations

import tempfile

import pytest
from graphs import edges_df
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from knitgraph.operators import degrees as D
from knitgraph.operators import estimates as X
from knitgraph.operators import triangles as TR
from knitgraph.plans import edge_jobs, estimate_jobs
from knitgraph.plans.tables import clean_graph, raw_edges
from knitgraph.sources import tsv


@pytest.fixture(scope="module")
def graph(spark, small_dir):
    return clean_graph(spark, small_dir).cache()


def test_vertex_count_estimate(spark, small_dir, graph):
    exact = D.degrees(graph).count()
    est = X.vertex_count(raw_edges(spark, small_dir)).first().vertices_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_degree_quantiles_rank_error(graph):
    degs = sorted(r.degree for r in D.degrees(graph).collect())
    n = len(degs)
    for row in X.degree_quantiles(D.degrees(graph)).collect():
        ranks = [i + 1 for i, d in enumerate(degs) if d == row.degree]
        assert min(abs(i - row.quantile * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(graph):
    deg = {r.vertex: r.degree for r in D.degrees(graph).collect()}
    slots = sum(deg.values())
    got = {r.vertex: r.degree_estimate for r in X.heavy_hitters(D.degrees(graph)).collect()}
    assert all(v in got for v, d in deg.items() if d >= 0.001 * slots)
    assert all(deg[v] >= 0.0009 * slots for v in got)


def test_triangle_estimate_sampled(graph):
    exact = TR.triangle_total(graph).first().triangles
    assert X.triangle_estimate(graph).first().triangles_estimate == exact
    wedges = D.wedge_count(D.oriented_edges(graph)).first().wedges
    for seed in (1, 2, 3):
        sampled = X.triangle_estimate(graph, wedges=wedges * 3 // 4, seed=seed).first().triangles_estimate
        assert sampled != exact
        assert abs(sampled - exact) <= 0.05 * exact


@pytest.mark.parametrize("size", [2, 3, 6, 7])
def test_a_full_draw_has_every_wedge_once(spark, size):
    lists = spark.createDataFrame([(0, list(range(size))), (1, [])], "vertex long, out array<long>")
    drawn = [tuple(r) for r in X.draw_wedges(lists, F.lit(1.0)).collect()]
    assert sorted(drawn) == [(a, b) for a in range(size) for b in range(a + 1, size)]


def test_small_draws_are_right_on_average(spark):
    """A tenth of the wedges of a graph of triangles and open wedges, drawn with many seeds."""
    closed = [(10 * i + a, 10 * i + b) for i in range(40) for a, b in ((0, 1), (0, 2), (1, 2))]
    graph = edges_df(spark, closed + [(10 * i + 1, 10 * i + 5) for i in range(40)]).cache()
    got = [X.triangle_estimate(graph, wedges=20, seed=seed).first().triangles_estimate for seed in range(12)]
    assert len(set(got)) > 1
    assert abs(sum(got) / len(got) - 40) < 12


def test_vertex_triangle_estimate(graph):
    """Every estimate belongs to a vertex in a triangle; with all edges sampled it is exact."""
    exact = {r.vertex: r.triangles for r in TR.vertex_triangles(graph).collect()}
    assert {r.vertex: r.triangles_estimate for r in X.vertex_triangle_estimate(graph, p=1.0).collect()} == exact
    half = {r.vertex: r.triangles_estimate for r in X.vertex_triangle_estimate(graph, p=0.5).collect()}
    assert half.keys() <= exact.keys()
    assert sum(half.values()) == pytest.approx(sum(exact.values()), rel=0.15)


def test_average_clustering_estimate(spark, small_dir):
    exact = edge_jobs.average_clustering(spark, small_dir).first().all_average
    est = estimate_jobs.approx_average_clustering(spark, small_dir).first().average_estimate
    assert est != exact
    assert abs(est - exact) <= 0.01


def test_transitivity_is_exact(spark, small_dir):
    exact = edge_jobs.global_transitivity(spark, small_dir).first().transitivity
    est = estimate_jobs.approx_transitivity(spark, small_dir).first().transitivity_estimate
    assert abs(est - exact) <= 1e-12


def test_tsv_modes(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/edges"
    df = spark.createDataFrame([(1, 2), (-3, 4294967296)], "u bigint, v bigint")
    tsv.write_tsv(df, path)
    with pytest.raises(AnalysisException):
        tsv.write_tsv(df, path)
    tsv.write_tsv(df, path, mode="overwrite")
    assert sorted(tuple(r) for r in tsv.read_edges_tsv(spark, path).collect()) == [(-3, 4294967296), (1, 2)]


def test_wedge_group_lines_round_trip(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/groups"
    groups = spark.createDataFrame([(1, 2, [5]), (3, 9, [-1, 0, 7])], "u bigint, v bigint, centers array<bigint>")
    tsv.write_wedge_groups(groups, path)
    back = sorted((r.u, r.v, tuple(r.centers)) for r in tsv.read_wedge_groups(spark, path).collect())
    assert back == [(1, 2, (5,)), (3, 9, (-1, 0, 7))]


def test_sorted_report_is_one_ordered_file(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    df = spark.createDataFrame([(v, 1.0 / (abs(v) + 1)) for v in range(-50, 50)],
                               "vertex bigint, coefficient double").repartition(5)
    tsv.write_sorted_report(df, root, by="vertex")
    parts = [f for f in spark.sparkContext.wholeTextFiles(root).keys().collect() if "part-" in f]
    assert len(parts) == 1
    lines = sorted(tsv.read_numbered_lines(spark, root).collect())
    assert [int(r.line.split("\t")[0]) for r in lines] == list(range(-50, 50))
    assert lines[50].line == "0\t1.0"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, small_dir):
    for name in ("clustering_from_raw_lines", "list_triangles", "graph_summary", "global_transitivity"):
        plan = _plan(getattr(edge_jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(edge_jobs.clean_edge_list(spark, small_dir))
    # Only the text column is read: ids and file names are pruned at the scan.
    assert "ReadSchema: struct<line:string>" in plan


def test_sorted_report_reference_format(spark, small_dir):
    lines = edge_jobs.sorted_clustering_report(spark, small_dir).orderBy("position").collect()
    vertices = [int(r.line.split("\t")[0]) for r in lines]
    assert vertices == sorted(vertices)
    assert [r.position for r in lines] == list(range(1, len(lines) + 1))
    coeffs = dict((r.vertex, r.coefficient) for r in edge_jobs.clustering_from_raw_lines(spark, small_dir).collect())
    assert all(float(r.line.split("\t")[1]) == coeffs[int(r.line.split("\t")[0])] for r in lines)



def test_lines_are_parsed_and_lists_built_once(spark, small_dir):
    for name in ("triangle_count", "clustering_from_raw_lines"):
        df = getattr(edge_jobs, name)(spark, small_dir)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan") == 1
        assert len([line for line in final.splitlines() if "functions=[partial_collect_list" in line]) == 1
