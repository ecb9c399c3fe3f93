"""The whole chain from raw edge lines to stored results, as one job that ends in files.

Each result has a folder of its own with headerless tab-separated text.  A step reads what
the step before has written, so lines are parsed once for the graph and a lost executor never
costs more than one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import clustering as C
from knitgraph.operators import degrees as D
from knitgraph.operators import triangles as TR
from knitgraph.operators.combine import side_by_side
from knitgraph.operators.edges import simplify_graph
from knitgraph.plans.tables import edge_lines
from knitgraph.session import fresh_dir
from knitgraph.sources import tsv
from knitgraph.sources.edge_text import malformed_lines, read_edge_list

OUTPUTS = ("edges", "degrees", "triangles", "coefficients", "quarantine", "totals")


def rebuild_outputs(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write all ``OUTPUTS`` of the edge ``lines`` under ``out_dir``.

    An output that exists is an error unless ``mode`` is ``overwrite``.  ``coefficients`` is one
    file in ascending vertex order.  ``totals`` names the edges, the degree-ordered wedges and the
    triangles, 0 for an empty graph.  The same lines always give the same rows, so a job that
    was stopped is simply run again with ``overwrite``.
    """
    spark = lines.sparkSession
    tsv.write_tsv(simplify_graph(read_edge_list(lines)), f"{out_dir}/edges", mode)
    graph = tsv.read_edges_tsv(spark, f"{out_dir}/edges")
    tsv.write_tsv(D.degrees(graph), f"{out_dir}/degrees", mode)
    degrees = tsv.read_vertex_table(spark, f"{out_dir}/degrees", "degree")
    tsv.write_tsv(TR.vertex_triangles(graph, degrees), f"{out_dir}/triangles", mode)
    triangles = tsv.read_vertex_table(spark, f"{out_dir}/triangles", "triangles")
    tsv.write_sorted_report(C.local_clustering(triangles, degrees), f"{out_dir}/coefficients", "vertex", mode)
    tsv.write_tsv(malformed_lines(lines).select("line_id", "reason"), f"{out_dir}/quarantine", mode)
    totals = side_by_side(D.edge_count(degrees), D.wedge_count(D.oriented_edges(graph, degrees)),
                          triangles.agg(F.expr("coalesce(sum(triangles), 0) div 3").alias("triangles")))
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("number")) for c in totals.columns])
    tsv.write_tsv(totals.select(F.inline(named)), f"{out_dir}/totals", mode)


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(output, line)``: every line that ``rebuild_outputs`` has written under ``out_dir``."""
    return reduce(DataFrame.unionByName, [
        spark.read.text(f"{out_dir}/{name}").select(F.lit(name).alias("output"), F.col("value").alias("line"))
        for name in OUTPUTS])


def rebuild_graph_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain over the edge_lines table into a fresh folder and return what it wrote."""
    out_dir = fresh_dir(spark, "graph-outputs")
    rebuild_outputs(edge_lines(spark, data_dir), out_dir)
    return read_outputs(spark, out_dir)
