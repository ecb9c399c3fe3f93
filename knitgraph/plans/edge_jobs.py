"""Jobs over the edge_lines table: cleaning, degrees, wedges, triangles and clustering.

Every job takes a session and the folder holding the Parquet tables and returns a
lazy DataFrame.  The cleaned graph is one plan fragment; within a job it is referenced
by the same DataFrame object wherever it is needed, so Spark reuses its shuffle instead
of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knitgraph.operators import clustering as C
from knitgraph.operators import degrees as D
from knitgraph.operators import directed as DI
from knitgraph.operators import edges as E
from knitgraph.operators import triangles as TR
from knitgraph.operators import wedges as W
from knitgraph.operators.combine import side_by_side
from knitgraph.plans.incremental import load_files
from knitgraph.plans.tables import clean_graph, edge_lines, raw_edges
from knitgraph.sources import edge_text, tsv
from knitgraph.session import fresh_dir

# ---------------------------------------------------------------- text and raw edges


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw directed edges ``(line_id, src, dst)``: loops, repeats and directions kept."""
    return raw_edges(spark, data_dir)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with line_id, file, line_no, the line and the reason."""
    return edge_text.malformed_lines(edge_lines(spark, data_dir))


def drop_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that is not a comment, ``(line_id, line)``, text unchanged."""
    return edge_text.drop_comment_lines(edge_lines(spark, data_dir))


def line_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: line counts by class (blank, comment, malformed, edge, loops)."""
    return edge_text.line_class_counts(edge_lines(spark, data_dir), by=["file"])


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edge rows whose ends differ, repeats and direction kept."""
    return E.drop_self_loops(raw_edges(spark, data_dir))


def canonicalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edge rows ``(line_id, u, v)`` with the smaller id first, loops kept."""
    return E.canonicalize_edges(raw_edges(spark, data_dir))


def dedupe_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical pairs of the raw edges, loops kept as ``(x, x)``."""
    return E.dedupe_edges(E.canonicalize_edges(raw_edges(spark, data_dir)))


def raw_endpoint_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint credits per vertex over raw edge rows, without any cleaning."""
    return D.degrees(raw_edges(spark, data_dir).select("src", "dst"))


def directed_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed arcs of the raw lines, loops dropped."""
    return E.directed_arcs(raw_edges(spark, data_dir))


# ---------------------------------------------------------------- the simple graph


def clean_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple undirected graph ``(u, v)``, u < v, of all edge lines."""
    return clean_graph(spark, data_dir)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vertex, degree)`` in the cleaned graph."""
    return D.degrees(clean_graph(spark, data_dir))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of edges, as half the degree sum."""
    return D.edge_count(D.degrees(clean_graph(spark, data_dir)))


def attach_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    g = clean_graph(spark, data_dir)
    return D.attach_degrees(g, D.degrees(g))


def orient_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge pointed from its lower- to its higher-ranked end."""
    return D.oriented_edges(clean_graph(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-neighbours under degree order, one sorted list per source vertex."""
    return D.adjacency_lists(D.oriented_edges(clean_graph(spark, data_dir)))


def wedge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: degree-ordered wedge total, counted without building wedges."""
    return D.wedge_count(D.oriented_edges(clean_graph(spark, data_dir)))


def wedges_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wedges_by_degree(clean_graph(spark, data_dir))


def group_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.group_wedges(W.wedges_by_degree(clean_graph(spark, data_dir)))


def wedges_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wedges with the centre at the smallest id (the whole set)."""
    return W.wedges_by_id(clean_graph(spark, data_dir))


def close_wedge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles from grouped degree-ordered wedges joined with the edges."""
    g = clean_graph(spark, data_dir)
    return W.close_wedge_groups(W.group_wedges(W.wedges_by_degree(g)), g)


def close_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles from id-ordered wedges by a semi join with the edges."""
    g = clean_graph(spark, data_dir)
    return W.close_wedges(W.wedges_by_id(g), g)


def union_edges_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and id-ordered wedges stacked under one pair key, tagged by origin."""
    g = clean_graph(spark, data_dir)
    return W.union_edges_wedges(g, W.wedges_by_id(g))


# ---------------------------------------------------------------- triangles


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triangle once as ``(u, v, center)``: middle, largest, smallest id."""
    return TR.list_triangles(clean_graph(spark, data_dir))


def vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vertex, triangles)`` for vertices in at least one triangle."""
    return TR.vertex_triangles(clean_graph(spark, data_dir))


def triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex counts through the wedge plan: degree-ordered wedges, semi join."""
    g = clean_graph(spark, data_dir)
    return TR.triangles_per_vertex(W.close_wedges(W.wedges_by_degree(g), g))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.triangle_total(clean_graph(spark, data_dir))


def triangle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: oriented wedge total W and triangle total T, the triangle job's figures."""
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return side_by_side(D.wedge_count(D.oriented_edges(g, deg)), TR.triangle_total(g, deg))


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.edge_support(clean_graph(spark, data_dir))


def _with_zeros(g: DataFrame) -> DataFrame:
    deg = D.degrees(g)
    return C.local_clustering(TR.vertex_triangles(g, deg), deg, include_zero=True)


def clustering_from_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw lines to local clustering of every vertex in a triangle."""
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return C.local_clustering(TR.vertex_triangles(g, deg), deg)


def local_clustering_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering through the triangle list, a cross-check of the flagship plan."""
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return C.local_clustering(TR.triangles_per_vertex(TR.list_triangles(g, deg)), deg)


def clustering_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_zeros(clean_graph(spark, data_dir))


def vertices_without_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return deg.join(TR.vertex_triangles(g, deg), "vertex", "left_anti")


def vertex_triad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return C.triad_counts(deg, TR.vertex_triangles(g, deg))


# ---------------------------------------------------------------- reports


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report: line classes, loops, edges, vertices, max degree, W, T."""
    lines = edge_lines(spark, data_dir)
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    shape = deg.agg(F.expr("coalesce(sum(degree), 0) div 2").alias("edges"),
                    F.count(F.lit(1)).alias("vertices"),
                    F.max("degree").alias("max_degree"))
    return side_by_side(edge_text.line_class_counts(lines), shape,
                        D.wedge_count(D.oriented_edges(g, deg)),
                        TR.triangle_total(g, deg))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    deg = D.degrees(clean_graph(spark, data_dir))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank; a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      *df.columns)


def top_degree_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    deg = D.degrees(clean_graph(spark, data_dir))
    return _ranked(deg, [F.col("degree").desc(), F.col("vertex").asc()], k)


def top_triangle_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    zeros = _with_zeros(clean_graph(spark, data_dir)).where(F.col("triangles") >= 1)
    out = _ranked(zeros.select("vertex", "triangles", "degree", "coefficient"),
                  [F.col("triangles").desc(), F.col("vertex").asc()], k)
    return out


def average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.average_clustering(_with_zeros(clean_graph(spark, data_dir)))


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clustering_by_degree(_with_zeros(clean_graph(spark, data_dir)))


def global_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    return C.global_transitivity(TR.triangle_total(g, deg), deg)


def jaccard_edge_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge: common neighbours (its triangle support) and Jaccard similarity."""
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    support = TR.edge_support(g, deg)
    du = deg.select(F.col("vertex").alias("u"), F.col("degree").alias("u_degree"))
    dv = deg.select(F.col("vertex").alias("v"), F.col("degree").alias("v_degree"))
    both = support.join(du, "u").join(dv, "v")
    common = F.col("support")
    union = F.col("u_degree") + F.col("v_degree") - common
    return both.select("u", "v", common.alias("common"),
                       (common.cast("double") / union.cast("double")).alias("jaccard"))


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of endpoint degrees over both orientations of every edge.

    Both ends then have the same spread, so the correlation is covariance over variance;
    NULL where all degrees are equal.
    """
    g = clean_graph(spark, data_dir)
    ed = D.attach_degrees(g, D.degrees(g))
    obs = ed.select(F.explode(F.array(
        F.struct(F.col("u_degree").alias("a"), F.col("v_degree").alias("b")),
        F.struct(F.col("v_degree").alias("a"), F.col("u_degree").alias("b")))).alias("o"))
    return obs.agg((F.count(F.lit(1)) / 2).cast("bigint").alias("edges"),
                   F.try_divide(F.covar_pop(F.col("o.a").cast("double"), F.col("o.b").cast("double")),
                                F.var_pop(F.col("o.a").cast("double"))).alias("assortativity"))


def average_neighbor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    g = clean_graph(spark, data_dir)
    deg = D.degrees(g)
    ends = D.attach_degrees(g, deg).select(F.explode(F.array(
        F.struct(F.col("u").alias("vertex"), F.col("v_degree").alias("near")),
        F.struct(F.col("v").alias("vertex"), F.col("u_degree").alias("near")))).alias("end"))
    return (ends.groupBy("end.vertex")
            .agg(F.count(F.lit(1)).alias("degree"), F.avg(F.col("end.near").cast("double")).alias("neighbor_degree")))


# ---------------------------------------------------------------- file hand-offs


def edge_tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned edges written as tab-separated text and read back strictly."""
    path = fresh_dir(spark, "edges-tsv")
    tsv.write_tsv(clean_graph(spark, data_dir), path)
    return tsv.read_edges_tsv(spark, path)


def vertex_triangle_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex triangle counts written as tab-separated text and read back."""
    path = fresh_dir(spark, "vertex-triangles-tsv")
    tsv.write_tsv(vertex_triangle_counts(spark, data_dir), path)
    return tsv.read_vertex_table(spark, path, "triangles")


def wedge_group_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "wedge-groups")
    tsv.write_wedge_groups(group_wedges(spark, data_dir), path)
    return tsv.read_wedge_groups(spark, path)


def sorted_clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship coefficients as one sorted text file, numbered line by line."""
    path = fresh_dir(spark, "clustering-report")
    tsv.write_sorted_report(clustering_from_raw_lines(spark, data_dir), path, by="vertex")
    return tsv.read_numbered_lines(spark, path)


def id_ordered_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-ordered wedges stored as a typed table and read back by a separate reader."""
    path = fresh_dir(spark, "id-wedges")
    tsv.store_table(W.wedges_by_id(clean_graph(spark, data_dir)), path)
    return spark.read.parquet(path)


def close_stored_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored id-ordered wedges closed against the edges: one row per triangle."""
    wedges = id_ordered_wedges(spark, data_dir)
    return W.close_wedges(wedges, clean_graph(spark, data_dir))


# ---------------------------------------------------------------- direction as given


def reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return DI.reciprocity(E.directed_arcs(raw_edges(spark, data_dir)))


def in_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return DI.in_out_degrees(E.directed_arcs(raw_edges(spark, data_dir)))


def directed_triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return DI.triad_census(E.directed_arcs(raw_edges(spark, data_dir)))


def incremental_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge-list files one by one into a stored table; see ``plans.incremental``."""
    return load_files(spark, edge_lines(spark, data_dir), fresh_dir(spark, "edge-table"))
