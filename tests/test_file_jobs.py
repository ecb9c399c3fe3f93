"""Graph jobs that end in files: outputs, totals, refusal, overwriting and a repeated run."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from graphs import KITE, edges_df
from knitgraph.plans import file_jobs as J

# Made-up lines: the kite with repeats, a loop, a comment and a malformed line.
LINES = [f"{a}\t{b}" for a, b in KITE] + ["2 1", "5 5", "# kite", "7"]


def contents(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def run_all(lines, out, mode=J.REFUSE):
    edges = J.clean_edges(lines, out, mode)
    degrees = J.count_degrees(edges, out, mode)
    triangles = J.count_triangles(edges, degrees, out, mode)
    J.list_triangles(edges, out, mode)
    return J.rate_clustering(degrees, triangles, out, mode)


def test_jobs_write_refuse_and_repeat(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kite"
    lines = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(LINES)], "line_id long, file string, line_no long, line string")
    coefficients = {r.vertex: r.coefficient for r in run_all(lines, out).collect()}
    assert coefficients == {1: 1 / 6, 2: 2 / 3, 3: 2 / 3, 4: 1 / 3}
    names = ("edges", "quarantine", "degrees", "degree_totals", "triangles", "triangle_totals", "triangle_list", "coefficients")
    first = {name: contents(spark, f"{out}/{name}") for name in names}
    assert first["quarantine"] == ["11\tone_token"] and first["degree_totals"] == ["edges\t8"]
    assert first["triangle_totals"] == ["triangles\t2", "wedges\t4"] and first["triangle_list"] == ["2\t3\t1", "3\t4\t2"]

    other = lines.limit(0)
    with pytest.raises(AnalysisException):
        J.clean_edges(other, out)
    assert {name: contents(spark, f"{out}/{name}") for name in names} == first
    run_all(lines, out, "overwrite")
    assert {name: contents(spark, f"{out}/{name}") for name in names} == first
    assert run_all(other, out, "overwrite").count() == 0
    assert contents(spark, f"{out}/triangle_totals") == ["triangles\t0", "wedges\t0"]


def test_vertices_without_triangles_on_request(spark):
    out, edges = tempfile.mkdtemp(prefix="run-", dir="/tmp"), edges_df(spark, KITE)
    counts = J.count_triangles(edges, J.count_degrees(edges, out), out, include_zero=True)
    assert {r.vertex: r.triangles for r in counts.collect()} == {1: 1, 2: 2, 3: 2, 4: 1, 5: 0, 6: 0, 7: 0}
