"""Edge-list text: classify lines, parse raw edges and quarantine malformed lines.

Input is a lines table ``(line_id, file, line_no, line)``, either stored as a table or
produced by :func:`read_text_lines` from plain text files.  A line is blank (no token),
a comment (first token starts with ``#`` or ``%``), an edge line (first two tokens are
signed 64-bit integers; later tokens are ignored) or malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.functions.text import (COMMENT_PREFIXES, first_token, is_comment_token,
                                     second_token, token_parts)

ON_MALFORMED = ("quarantine", "fail")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as a lines table: one row per text line.

    ``line_id`` is unique but not dense; ``line_no`` is not known for plain text and is
    left NULL.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def classify_lines(lines: DataFrame, prefixes=COMMENT_PREFIXES) -> DataFrame:
    """Add columns kind, src, dst and reason to every line (see ``line_parts``).

    The two leading tokens are cut once per line inside a one-row ``inline``: the
    optimizer cannot push later filters through it, so the patterns are not evaluated
    again inside every condition that uses the tokens.
    """
    line = F.col("line")
    cut = lines.select("*", F.inline(F.array(F.struct(first_token(line).alias("_t1"),
                                                       second_token(line).alias("_t2")))))
    return (cut.select(*lines.columns, *token_parts(F.col("_t1"), F.col("_t2"), prefixes)))


def _fail_on(kind: Column, line_id: Column) -> Column:
    return F.when(kind == "malformed",
                  F.raise_error(F.concat(F.lit("malformed edge line, line_id "),
                                         line_id.cast("string"))))


def read_edge_list(lines: DataFrame, on_malformed: str = "quarantine", keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Raw directed edges ``(line_id, src, dst)``, one row per edge line.

    ``keep_columns`` names columns of ``lines`` to keep after ``line_id``.

    Loops, repeats and both directions are kept.  Malformed lines give no row; with
    ``on_malformed="fail"`` the first one stops the job instead.  The quarantine rows
    themselves come from :func:`malformed_lines`.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    parts = classify_lines(lines.select("line_id", *keep_columns, "line"))
    keep = F.col("kind") == "edge"
    if on_malformed == "fail":
        # One expression, so the optimizer cannot test the edge class first and skip
        # the error for malformed lines.
        keep = _fail_on(F.col("kind"), F.col("line_id")).otherwise(keep)
    return parts.where(keep).select("line_id", *keep_columns, "src", "dst")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows ``(line_id, file, line_no, line, reason)`` for malformed lines."""
    return (classify_lines(lines)
            .where(F.col("kind") == "malformed")
            .select("line_id", "file", "line_no", "line", "reason"))


def drop_comment_lines(lines: DataFrame, prefixes=COMMENT_PREFIXES) -> DataFrame:
    """Lines ``(line_id, line)`` whose first token is not a comment, text unchanged."""
    token = first_token(F.col("line"))
    return (lines.where(~is_comment_token(token, prefixes))
            .select("line_id", "line"))


def line_class_counts(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Line counts by class, overall or per ``by`` columns.

    Columns: lines, blank_lines, comment_lines, malformed_lines, edge_lines, loops.
    One pass with partial aggregation; every count is 0 rather than NULL.
    """
    by = by or []
    parts = classify_lines(lines.select(*by, "line_id", "line"))
    kind = F.col("kind")

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    aggs = [F.count(F.lit(1)).alias("lines"),
            n(kind == "blank").alias("blank_lines"),
            n(kind == "comment").alias("comment_lines"),
            n(kind == "malformed").alias("malformed_lines"),
            n(kind == "edge").alias("edge_lines"),
            n((kind == "edge") & (F.col("src") == F.col("dst"))).alias("loops")]
    return parts.groupBy(*by).agg(*aggs)
