"""What the corpus operators share: stable sampling, bounded training samples and
materialised hand-offs."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.session import fresh_dir, work_dir

_BUCKETS = 1 << 30
ROW_KEY = "row key"

# How byte-level vocabularies write bytes: visible Latin-1 characters stand for themselves,
# the other bytes are numbered from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = dict(zip([b for b in range(256) if b not in _VISIBLE], range(256, 512)))


def stable_share(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` only."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def sample_about(df: DataFrame, key: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df``, every row equally likely, the same ones in every run."""
    total = df.count()
    return df if total <= rows else df.where(stable_share(F.col(key), seed) < rows / total)


def crc_fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that its rows are
    computed once and survive a lost executor."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` with a different number for every row in ``ROW_KEY``, for tables whose ids
    may be missing or repeated; written out, so that every read sees the same numbers."""
    return saved(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "rows")


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage replaced by a reliable checkpoint in the shared folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def kept_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, done once in the life of a Python worker.

    Spark runs many tasks in one worker, and each unpacks the functions of this package anew.
    What is to outlast a task is therefore kept in a module of the worker's own.
    """
    store = vars(sys.modules.setdefault("knitgraph_worker_store", ModuleType("knitgraph_worker_store")))
    return store.setdefault("kept", {}).get(key) or store["kept"].setdefault(key, make())


class RecentlyUsed(dict):
    """Results of ``compute`` by their argument, for work that repeats.

    About ``keep`` results or more are held, twice as many at most: when the newer half is full,
    what has not been used since the last time goes.
    """

    def __init__(self, compute: Callable[[Hashable], Any], keep: int):
        super().__init__()
        self.compute, self.keep, self.older = compute, keep, {}

    def __missing__(self, key: Hashable) -> Any:
        found = self.older.pop(key, None)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.keep:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def without_near_copies(texts: list[str]) -> list[int]:
    """Positions of ``texts`` that share neither of two min-hashed three-word shingles
    with an earlier text; used on bounded training samples so that one copied page does
    not outvote the rest."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, text in enumerate(texts):
        words = text.encode("utf-8", "replace").split()
        shingles = {b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))}
        marks = {(0, min(map(zlib.crc32, shingles))), (1, min(map(zlib.adler32, shingles)))}
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept
