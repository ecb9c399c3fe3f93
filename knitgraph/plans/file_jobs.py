"""The single graph jobs, from edge lines to text files.

Each job writes its results to folders of its own under ``out_dir``, as headerless tab-separated
text, and returns what it wrote, read back.  An output that exists is an error and nothing is
written, unless ``mode`` is ``overwrite``; then the same input gives the same files' content
again, so a job that was stopped is simply run once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knitgraph.operators import clustering as C
from knitgraph.operators import degrees as D
from knitgraph.operators import triangles as TR
from knitgraph.operators.combine import side_by_side
from knitgraph.operators.edges import simplify_graph
from knitgraph.operators.numbering import number_edges, number_vertices
from knitgraph.plans.tables import edge_lines
from knitgraph.session import fresh_dir
from knitgraph.sources import tsv
from knitgraph.sources.edge_text import malformed_lines, read_edge_list

REFUSE = "errorifexists"
_TRIANGLES = T.StructType([T.StructField(c, T.LongType(), False) for c in ("u", "v", "center")])
_NUMBERS = T.StructType([T.StructField(c, T.LongType(), False) for c in ("number", "vertex")])


def write_totals(totals: DataFrame, path: str, mode: str) -> None:
    """One line ``name<TAB>number`` for every column of a one-row frame."""
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("number")) for c in totals.columns])
    tsv.write_tsv(totals.select(F.inline(named)), path, mode)


def clean_edges(lines: DataFrame, out_dir: str, mode: str = REFUSE) -> DataFrame:
    """Write ``edges``, the simple graph, and ``quarantine``: id and reason of every malformed line."""
    tsv.write_tsv(simplify_graph(read_edge_list(lines)), f"{out_dir}/edges", mode)
    tsv.write_tsv(malformed_lines(lines).select("line_id", "reason"), f"{out_dir}/quarantine", mode)
    return tsv.read_edges_tsv(lines.sparkSession, f"{out_dir}/edges")


def count_degrees(edges: DataFrame, out_dir: str, mode: str = REFUSE) -> DataFrame:
    """Write ``degrees`` and the number of edges, half their sum, as ``degree_totals``."""
    tsv.write_tsv(D.degrees(edges), f"{out_dir}/degrees", mode)
    degrees = tsv.read_vertex_table(edges.sparkSession, f"{out_dir}/degrees", "degree")
    write_totals(D.edge_count(degrees), f"{out_dir}/degree_totals", mode)
    return degrees


def count_triangles(edges: DataFrame, degrees: DataFrame, out_dir: str, mode: str = REFUSE,
                    include_zero: bool = False) -> DataFrame:
    """Write ``triangles`` per vertex, and the degree-ordered wedges and the triangles of the graph
    as ``triangle_totals``.  Vertices in no triangle are listed with ``include_zero`` only."""
    counts = TR.vertex_triangles(edges, degrees)
    if include_zero:
        counts = (degrees.join(counts, "vertex", "left")
                  .select("vertex", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))
    tsv.write_tsv(counts, f"{out_dir}/triangles", mode)
    triangles = tsv.read_vertex_table(edges.sparkSession, f"{out_dir}/triangles", "triangles")
    total = triangles.agg(F.expr("coalesce(sum(triangles), 0) div 3").alias("triangles"))
    write_totals(side_by_side(D.wedge_count(D.oriented_edges(edges, degrees)), total), f"{out_dir}/triangle_totals", mode)
    return triangles


def list_triangles(edges: DataFrame, out_dir: str, mode: str = REFUSE) -> DataFrame:
    """Write ``triangle_list``: middle, largest and smallest id of every triangle."""
    tsv.write_tsv(TR.list_triangles(edges), f"{out_dir}/triangle_list", mode)
    return tsv.read_tsv(edges.sparkSession, f"{out_dir}/triangle_list", _TRIANGLES)


def rate_clustering(degrees: DataFrame, triangles: DataFrame, out_dir: str, mode: str = REFUSE) -> DataFrame:
    """Write ``coefficients``, one file in ascending vertex order."""
    tsv.write_sorted_report(C.local_clustering(triangles, degrees), f"{out_dir}/coefficients", "vertex", mode)
    return tsv.read_vertex_table(degrees.sparkSession, f"{out_dir}/coefficients", "coefficient", T.DoubleType())


def export_numbered(edges: DataFrame, out_dir: str, mode: str = REFUSE) -> DataFrame:
    """Write ``dictionary``, a small number and the id of every vertex, and ``numbered_edges``, every
    edge as two such numbers, for tools that are limited to 32-bit ids."""
    tsv.write_tsv(number_vertices(D.degrees(edges)), f"{out_dir}/dictionary", mode)
    dictionary = tsv.read_tsv(edges.sparkSession, f"{out_dir}/dictionary", _NUMBERS)
    tsv.write_tsv(number_edges(edges, dictionary).select("low_number", "high_number"), f"{out_dir}/numbered_edges", mode)
    numbered = tsv.read_edges_tsv(edges.sparkSession, f"{out_dir}/numbered_edges")
    low, high = [dictionary.select(F.col("number").alias(end), F.col("vertex").alias(name))
                 for end, name in (("u", "low_vertex"), ("v", "high_vertex"))]
    return numbered.join(low, "u").join(high, "v").select(
        F.col("u").alias("low_number"), F.col("v").alias("high_number"), "low_vertex", "high_vertex")


# ---------------------------------------------------------------- over the edge_lines table


def _cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    out_dir = fresh_dir(spark, "graph-job")
    return clean_edges(edge_lines(spark, data_dir), out_dir), out_dir


def cleaned_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple graph, by way of its files."""
    return _cleaned(spark, data_dir)[0]


def degree_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degree of every vertex, from edge files to degree files."""
    return count_degrees(*_cleaned(spark, data_dir))


def triangle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The triangles of every vertex in one, from edge and degree files to count files."""
    edges, out_dir = _cleaned(spark, data_dir)
    return count_triangles(edges, count_degrees(edges, out_dir), out_dir)


def clustering_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local clustering of every vertex in a triangle, each step reading the files of those before."""
    edges, out_dir = _cleaned(spark, data_dir)
    degrees = count_degrees(edges, out_dir)
    return rate_clustering(degrees, count_triangles(edges, degrees, out_dir), out_dir)


def compact_id_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned graph under numbers from 1 to n, read back from its files with the original ids."""
    return export_numbered(*_cleaned(spark, data_dir))
