"""Jobs over stored metric text (the metric_lines table): load, validate, cluster, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import degrees as D
from knitgraph.operators.clustering import coefficient
from knitgraph.plans.tables import clean_graph, table
from knitgraph.sources import metric_text


def _metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "metric_lines")


def read_vertex_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored metric lines as typed rows ``(line_id, metric, vertex, value)``."""
    return metric_text.read_vertex_metric(_metric_lines(spark, data_dir))


def invalid_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of invalid stored metric lines, with the reason."""
    return metric_text.invalid_metric_lines(_metric_lines(spark, data_dir))


def clustering_from_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering from stored degrees and triangle counts.

    A vertex needs one consistent value in each metric; conflicting repeats are left
    out.  Values above 1 from inconsistent inputs are kept; degree 0 or 1 gives NULL.
    """
    s = metric_text.metric_summary(read_vertex_metric(spark, data_dir))
    ok = ((F.col("degree_lines") > 0) & (F.col("triangle_lines") > 0)
          & (F.col("d_min") == F.col("d_max")) & (F.col("t_min") == F.col("t_max")))
    return s.where(ok).select("vertex", coefficient(F.col("t_min"), F.col("d_min")).alias("coefficient"))


def stored_metric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex checks of stored metrics, plus one NULL-vertex row counting invalid lines."""
    lines = _metric_lines(spark, data_dir)
    parsed = metric_text.parse_metric_lines(lines)
    valid = parsed.where(F.col("reason").isNull())
    s = metric_text.metric_summary(valid)
    one_d = (F.col("degree_lines") > 0) & (F.col("d_min") == F.col("d_max"))
    one_t = (F.col("triangle_lines") > 0) & (F.col("t_min") == F.col("t_max"))
    d = F.col("d_min")
    per_vertex = s.select(
        "vertex", "degree_lines", "triangle_lines",
        F.coalesce((F.col("d_min") != F.col("d_max")) | (F.col("t_min") != F.col("t_max")),
                   F.lit(False)).alias("conflicting"),
        ((F.col("triangle_lines") > 0) & (F.col("degree_lines") == 0)).alias("orphan"),
        F.coalesce(one_d & one_t & (F.col("t_min") > d * (d - 1) / 2),
                   F.lit(False)).alias("impossible"),
        F.lit(0).cast("bigint").alias("invalid_lines"))
    invalid = (parsed.where(F.col("reason").isNotNull())
               .agg(F.count(F.lit(1)).alias("invalid_lines"))
               .where(F.col("invalid_lines") > 0)
               .select(F.lit(None).cast("bigint").alias("vertex"),
                       F.lit(0).cast("bigint").alias("degree_lines"),
                       F.lit(0).cast("bigint").alias("triangle_lines"),
                       F.lit(False).alias("conflicting"), F.lit(False).alias("orphan"),
                       F.lit(False).alias("impossible"),
                       F.col("invalid_lines").cast("bigint")))
    return per_vertex.unionByName(invalid)


def stored_degree_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose stored degree differs from the degree in the current edge lines.

    A vertex whose stored lines contradict each other is left out.
    """
    s = metric_text.metric_summary(read_vertex_metric(spark, data_dir))
    stored = s.where(F.col("degree_lines") > 0).select(
        "vertex", F.col("d_min").alias("stored_degree"), (F.col("d_min") != F.col("d_max")).alias("conflicting"))
    current = D.degrees(clean_graph(spark, data_dir)).select(
        "vertex", F.col("degree").alias("current_degree"))
    both = stored.join(current, "vertex", "full_outer")
    differs = ~F.col("stored_degree").eqNullSafe(F.col("current_degree").cast("double"))
    return both.where(differs & ~F.coalesce("conflicting", F.lit(False))).select("vertex", "stored_degree", "current_degree")
