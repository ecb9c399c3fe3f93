"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Spark's block matrices carry the work.  The centred vectors become the rows of a matrix in
blocks; its transpose times itself is the scatter matrix, small enough to be taken apart on the
driver; and the rows times the whitening matrix are the whitened vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knitgraph.llm.common import ROW_KEY, saved, with_row_keys

_ROWS_A_BLOCK = 1024
_BYTES_A_TASK = 64 << 20
INDEX = "row index"


class Whitening(NamedTuple):
    """What whitening learned, and ``rows``: the vectors with ``whitened``, their components."""

    rows: DataFrame
    n: int
    sums: list
    variances: np.ndarray
    total_variance: float


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its rows numbered from 0 without gaps in ``INDEX``, written out once."""
    rows = with_row_keys(df)
    part = F.shiftright(ROW_KEY, 33)  # the number is made of the partition and the place in it
    parts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(ROW_KEY).alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part")  # one row a partition
            .withColumn(INDEX, F.col(ROW_KEY) + F.col("shift")).drop("part", "shift", ROW_KEY))


def _block_matrix(rows: DataFrame, values: str, n: int, width: int) -> BlockMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col(INDEX).alias("index"), array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(_ROWS_A_BLOCK, _ROWS_A_BLOCK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The result is one block or few, so the long side is split over as many tasks as it takes;
    Python's ``multiply`` has no parameter for that.
    """
    tasks = max(1, math.ceil(matrix.numRows() * matrix.numCols() * 8 / _BYTES_A_TASK))
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, _ROWS_A_BLOCK, _ROWS_A_BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int, vector_col: str = "vector") -> Whitening:
    """Whiten an array column of numbers by the ``components`` directions of most variance.

    The covariance is over all rows, with their number as divisor.  ``whitened`` has one entry a
    direction, strongest first; where less than one part in 10^12 of the strongest one's
    variance is left, the entry is 0.  Rows that are NULL or have another length than most are
    left out (of equally common lengths, the longest counts).  Repeated rows all count.  Without
    rows, or without entries in them, ``rows`` is empty.
    """
    usual = (vectors.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    width = usual.width if usual else 0
    rows = numbered(vectors.where(F.size(vector_col) == width))
    if not width:
        return Whitening(rows.withColumn("whitened", F.array().cast("array<double>")).limit(0), 0, [], np.zeros(0), 0.0)
    per_place = (rows.select(F.posexplode(vector_col).alias("place", "value"))
                 .groupBy("place").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("place").collect())
    n, sums = per_place[0].n, [r["sum"] for r in per_place]  # as many as a vector has entries
    means = F.array(*[F.lit(float(s) / n) for s in sums])
    matrix = _block_matrix(rows.withColumn("centred", F.zip_with(vector_col, means, lambda x, m: x - m)), "centred", n, width)
    variances, directions = np.linalg.eigh(_scatter(matrix) / n)
    variances, directions = np.maximum(variances[::-1], 0.0), directions[:, ::-1]
    kept = min(components, width)
    scale = np.array([v ** -0.5 if v > variances[0] * 1e-12 else 0.0 for v in variances[:kept]])
    weights = rows.sparkSession.createDataFrame(
        [(i, w.tolist()) for i, w in enumerate(directions[:, :kept] * scale)], f"`{INDEX}` long, weights array<double>")
    whitened = matrix.multiply(_block_matrix(weights, "weights", width, kept)).toIndexedRowMatrix()
    # The rows stay in the JVM: Python's ``rows`` would unpack every vector.
    back = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model)
    found = back.select(F.col("index").alias(INDEX), vector_to_array("vector").alias("whitened"))
    return Whitening(saved(rows.join(found, INDEX).drop(INDEX), "whitened"), n, sums, variances[:kept], float(variances.sum()))


def identity_error(rows: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity; 0 for no rows."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first() if pairs else []
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True) if c is not None), default=0.0)
