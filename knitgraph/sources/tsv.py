"""Tab-separated text and typed tables: the file hand-offs between graph jobs.

Writers never touch sibling paths; they fail when the output exists unless
``mode="overwrite"`` is given.  Readers take an explicit schema and fail on any line
that does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE_SCHEMA = T.StructType([T.StructField("u", T.LongType(), False),
                            T.StructField("v", T.LongType(), False)])


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists",
              max_files: int | None = None) -> None:
    """Headerless tab-separated text parts, one line per row.

    ``max_files`` merges partitions without a shuffle to cap the part count.
    """
    if max_files is not None:
        df = df.coalesce(max_files)
    df.write.mode(mode).csv(path, sep="\t", header=False)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headerless tab-separated text with ``schema``; any malformed line fails the read."""
    return spark.read.csv(path, schema=schema, sep="\t", header=False, mode="FAILFAST")


def read_edges_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned edges ``(u, v)`` written by :func:`write_tsv`, not normalised again."""
    return read_tsv(spark, path, EDGE_SCHEMA)


def read_vertex_table(spark: SparkSession, path: str, name: str,
                      dtype: T.DataType = T.LongType()) -> DataFrame:
    """A stored per-vertex metric ``(vertex, <name>)`` from tab-separated text."""
    schema = T.StructType([T.StructField("vertex", T.LongType(), False),
                           T.StructField(name, dtype, False)])
    return read_tsv(spark, path, schema)


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A typed binary (Parquet) table that a later job reads back unchanged."""
    df.write.mode(mode).parquet(path)


def write_wedge_groups(groups: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Variable-width lines ``u<TAB>v<TAB>c1<TAB>c2...``."""
    null_key = F.col("u").isNull() | F.col("v").isNull()
    line = F.when(null_key, F.raise_error(F.lit("wedge group with a NULL end"))).otherwise(
        F.concat_ws("\t", F.col("u").cast("string"), F.col("v").cast("string"),
                    F.col("centers").cast("array<string>")))
    groups.select(line.alias("value")).write.mode(mode).text(path)


def read_wedge_groups(spark: SparkSession, path: str) -> DataFrame:
    """``(u, v, centers)`` from variable-width lines; trailing empty fields are dropped."""
    fields = F.split(F.regexp_replace("value", r"\t+\z", ""), "\t", -1)
    return (spark.read.text(path)
            .select(fields.alias("f"))
            .select(F.col("f")[0].cast("bigint").alias("u"),
                    F.col("f")[1].cast("bigint").alias("v"),
                    F.slice("f", 3, F.size("f") - 2).cast("array<bigint>").alias("centers")))


def write_sorted_report(df: DataFrame, path: str, by: str, mode: str = "errorifexists") -> None:
    """One text file of tab-joined columns in ascending ``by`` order.

    One file in order means one writing task: it gets all lines and sorts them itself,
    spilling to disk where they exceed its memory.  Doubles are written in JVM style
    (``1.0``, ``6.0E-4``).
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns])
    (df.repartition(1).sortWithinPartitions(by).select(line.alias("value"))
     .write.mode(mode).text(path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(position, line)`` for a text file, numbering lines from 1 in file order.

    Each input split is numbered on its own; split offsets come from a table with one
    row per split.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq"),
                     F.col("value").alias("line")))
    per_block = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("file", "block",
                               F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file", "block").orderBy("seq")
    numbered = lines.select("file", "block", "line",
                            F.row_number().over(within).alias("k"))
    return (numbered.join(offsets, ["file", "block"])
            .select((F.col("offset") + F.col("k")).cast("bigint").alias("position"), "line"))
