"""Exact top-k inner-product search by branch and bound over vertical vectors.

Vectors are stored dimension by dimension.  A query adds up one block of dimensions at a
time for all candidates still alive; what the remaining blocks can still add is at most
the product of the remaining norms, so candidates that cannot reach the k-th best score
any more are compacted away.  Nothing is approximated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LONG = 2 ** 63


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(vector: Column) -> Column:
    """True for a vector that is there and has only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


class VerticalVectors:
    """Candidate vectors of equal length, one row per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int):
        self.ids, self.block = ids, block
        self.columns = np.ascontiguousarray(vectors.T)
        starts = range(0, max(1, vectors.shape[1]), block)
        # remaining[b]: norm of each vector from block b on.
        self.remaining = [np.sqrt((self.columns[s:].astype(np.float64) ** 2).sum(0)) for s in starts] + [
            np.zeros(len(ids))]

    def best(self, query: np.ndarray, k: int, skip_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates, ties to the smaller id."""
        alive = np.flatnonzero(self.ids != skip_id)
        if not len(alive):
            return alive, alive
        scores = np.zeros(len(alive), self.columns.dtype)
        least = -np.inf
        for b, start in enumerate(range(0, max(1, len(query)), self.block)):
            part = query[start:start + self.block]
            columns = self.columns[start:start + self.block]
            scores = scores + part @ (columns if len(alive) == columns.shape[1] else columns[:, alive])
            rest = float(np.sqrt((query[start + self.block:].astype(np.float64) ** 2).sum()))
            if len(alive) <= k or not rest:
                continue
            if b == 0:  # finish a few promising candidates to learn a score to beat
                first = alive[np.argpartition(scores, -min(len(alive), 4 * k))[-4 * k:]]
                least = np.sort(query @ self.columns[:, first])[-k]
            bound = scores.astype(np.float64) + rest * self.remaining[b + 1][alive]
            keep = bound * (1 + 1e-12 * np.sign(bound)) + 1 >= float(least)
            alive, scores = alive[keep], scores[keep]
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][order], scores[order]


def _exact_type(queries: np.ndarray, candidates: np.ndarray):
    """The fastest number type that adds up every possible inner product exactly."""
    if not len(queries) or not len(candidates):
        return np.float64
    largest = float(np.sqrt((queries.astype(np.float64) ** 2).sum(1).max())
                    * np.sqrt((candidates.astype(np.float64) ** 2).sum(1).max()))
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else object


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, block: int = 16,
          queries_per_cell: int = 1024, candidates_per_cell: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the highest inner product.

    Both tables hold ``vec_id`` and ``v``, an array of whole numbers.  A row never finds
    its own id; rows that repeat an id count once (the smallest vector stays); vectors of
    different length do not meet.  Equal scores rank by smaller ``vec_id``.  Scores
    beyond 64 bits are held at the limit.

    Queries and candidates are dealt into cells of bounded size, each cell is searched on
    its own, and the cells' best rows are merged per query.
    """
    def once(df: DataFrame) -> DataFrame:
        return df.groupBy("vec_id").agg(F.min("v").alias("v"))

    query_groups = max(1, -(-queries.count() // queries_per_cell))
    groups = max(1, -(-candidates.count() // candidates_per_cell))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select(
            "vec_id", "v", F.size("v").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    cell = ["length", "query_group", "group"]
    left = dealt(once(queries), "query_group", query_groups, "group", groups).groupBy(*cell)
    right = dealt(once(candidates), "group", groups, "query_group", query_groups).groupBy(*cell)

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            q, c = np.array(asked.v.tolist()), np.array(stored.v.tolist())
            kind = _exact_type(q, c)
            as_kind = (lambda a: np.array([[int(x) for x in row] for row in a], object)) if kind is object else (
                lambda a: a.astype(kind))
            vectors = VerticalVectors(stored.vec_id.to_numpy(), as_kind(c), block if kind is not object else c.shape[1])
            for query_id, query in zip(asked.vec_id, as_kind(q), strict=True):
                ids, scores = vectors.best(query, k, query_id)
                found += [(query_id, i, min(_LONG - 1, max(-_LONG, int(s)))) for i, s in zip(ids, scores, strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
