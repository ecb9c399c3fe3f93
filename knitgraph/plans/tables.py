"""Loading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from knitgraph.operators.edges import simplify_graph
from knitgraph.sources.edge_text import read_edge_list


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other failure to read is an error: it must not pass for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "edge_lines")


def raw_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw directed edges ``(line_id, src, dst)`` parsed from the edge_lines table."""
    return read_edge_list(edge_lines(spark, data_dir))


def clean_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple undirected graph ``(u, v)`` of the edge_lines table."""
    return simplify_graph(raw_edges(spark, data_dir))
