"""Incremental load of edge-list files into a stored clean edge table.

All files that are not recorded as loaded are taken in one pass.  Each pair is stored under
the smallest file name that gives it, in a folder per file; a pair that is stored already is
written again only if a smaller name has turned up, and readers take the smallest.  The files
are recorded last.  Rows of files that are not recorded do not count, so a stop at any point
leaves a state that the next run completes, whatever files have arrived meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators.edges import canonicalize_edges, drop_self_loops
from knitgraph.plans.tables import read_if_written
from knitgraph.sources.edge_text import malformed_lines, read_edge_list

EDGE_TABLE_SCHEMA = "u bigint, v bigint, first_file string"
LOADED_SCHEMA = "file string"


def _stored_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    """``(u, v, first_file)`` of all recorded files, one row per pair."""
    loaded = read_if_written(spark, f"{table_path}/loaded", LOADED_SCHEMA)
    edges = read_if_written(spark, f"{table_path}/edges", EDGE_TABLE_SCHEMA)
    if loaded is None or edges is None:
        return spark.createDataFrame([], EDGE_TABLE_SCHEMA)
    recorded = edges.join(loaded.withColumnRenamed("file", "first_file"), "first_file", "left_semi")
    return recorded.groupBy("u", "v").agg(F.min("first_file").alias("first_file"))


def load_files(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Load every not-yet-loaded file of ``lines`` into the table at ``table_path``.

    ``lines`` is a lines table ``(line_id, file, line_no, line)``.  Returns the stored edge
    table ``(u, v, first_file)``.
    """
    loaded = read_if_written(spark, f"{table_path}/loaded", LOADED_SCHEMA)
    pending = lines if loaded is None else lines.join(loaded, "file", "left_anti")
    pairs = (canonicalize_edges(drop_self_loops(read_edge_list(pending, keep_columns=("file",))))
             .groupBy("u", "v").agg(F.min("file").alias("file")))
    stored = _stored_pairs(spark, table_path)
    new = (pairs.join(stored, ["u", "v"], "left").where("first_file IS NULL OR file < first_file")
           .select("u", "v", F.col("file").alias("first_file")))

    def write(rows: DataFrame, name: str, folder: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder)
         .parquet(f"{table_path}/{name}"))

    write(new, "edges", "first_file")
    write(malformed_lines(pending), "quarantine", "file")
    pending.select("file").distinct().write.mode("append").parquet(f"{table_path}/loaded")
    return _stored_pairs(spark, table_path).select("u", "v", "first_file")
