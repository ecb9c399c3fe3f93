"""Stored per-vertex metric text ``vertex<TAB>value`` from an earlier run.

The input is a table ``(line_id, metric, file, line)`` where metric names the folder
the line came from (``degree`` or ``triangles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.functions.text import metric_parts


def parse_metric_lines(metric_lines: DataFrame) -> DataFrame:
    """Every line with vertex, value and reason (NULL reason for a valid line)."""
    return metric_lines.select("line_id", "metric", "file", "line", *metric_parts(F.col("line")))


def read_vertex_metric(metric_lines: DataFrame) -> DataFrame:
    """Valid lines as ``(line_id, metric, vertex, value)``; repeats kept."""
    return (parse_metric_lines(metric_lines).where(F.col("reason").isNull())
            .select("line_id", "metric", "vertex", "value"))


def invalid_metric_lines(metric_lines: DataFrame) -> DataFrame:
    """Quarantine rows ``(line_id, metric, file, line, reason)``."""
    return (parse_metric_lines(metric_lines).where(F.col("reason").isNotNull())
            .select("line_id", "metric", "file", "line", "reason"))


def metric_summary(valid: DataFrame) -> DataFrame:
    """Per vertex: line counts and value ranges of both metrics, in one aggregate.

    Columns: vertex, degree_lines, triangle_lines, d_min, d_max, t_min, t_max.  A metric
    is consistent for a vertex when its min equals its max (7 and 7.0 are equal).
    """
    is_d = F.col("metric") == "degree"
    is_t = F.col("metric") == "triangles"
    value = F.col("value")
    return valid.groupBy("vertex").agg(
        F.count(F.when(is_d, 1)).alias("degree_lines"),
        F.count(F.when(is_t, 1)).alias("triangle_lines"),
        F.min(F.when(is_d, value)).alias("d_min"),
        F.max(F.when(is_d, value)).alias("d_max"),
        F.min(F.when(is_t, value)).alias("t_min"),
        F.max(F.when(is_t, value)).alias("t_max"))
