"""Near-duplicate documents by SimHash, found through pivot distance tables.

For every distinct fingerprint the Hamming distances to a table of reference fingerprints
(pivots) are computed.  Two fingerprints within ``r`` bits have distances to any pivot
that differ by at most ``r``, so a pair with a larger coordinate difference is discarded
without comparing the fingerprints themselves.

The pivots are laid out so that the table can also be joined on.  The base pivot is zero;
every other pivot sets two neighbouring bits, and these pivots form ``r + 4`` groups over
separate bit ranges.  A flipped bit outside a group's range moves the distances to the
base and to the group's pivots alike, so the distances relative to the base stay equal.
``r`` flipped bits leave at least four groups untouched: near fingerprints agree exactly
on the relative distances of some four groups, and those are the join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import cut
from knitgraph.operators.structure import connected_components

_PIVOTS = np.array([0] + [3 << bit for bit in range(0, 64, 2)], np.uint64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; a text without words, or NULL, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    votes = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, last)
    for at in range(0, last, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each text as a signed 64-bit number; see ``text_fingerprint``."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text)


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """The pivot table: one row per fingerprint, one Hamming distance per pivot."""
    return np.bitwise_count(fingerprints.astype(np.int64).view(np.uint64)[:, None] ^ _PIVOTS).astype(np.int8)


def join_keys(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Keys of each fingerprint: one for every choice of four groups of pivots."""
    distances = pivot_distances(fingerprints)
    relative = (distances[:, 1:] - distances[:, :1]) // 2 + 1  # 0, 1 or 2
    groups = []
    for columns in np.array_split(np.arange(relative.shape[1]), max_bits + 4):
        groups.append(relative[:, columns].astype(np.int64) @ 3 ** np.arange(len(columns)))
    keys = []
    for number, chosen in enumerate(combinations(groups, 4)):
        key = np.full(len(fingerprints), number, np.int64)
        for part in chosen:
            key = key * 3 ** 8 + part  # may wrap around; a clash only costs a comparison
        keys.append(key)
    return np.stack(keys, axis=1)


def bucket_links(fingerprints: np.ndarray, max_bits: int) -> list[dict[str, int]]:
    """Links that join each fingerprint of a bucket to the smallest one it can reach.

    Visits the bucket breadth first: each fingerprint is compared only with those not yet
    reached, first by pivot distances and then, where these agree, bit by bit.
    """
    bits = np.sort(fingerprints.astype(np.int64))
    table = pivot_distances(bits)[:, ::8]
    unsigned, rest, links = bits.view(np.uint64), np.arange(len(bits)), []
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and len(rest):
            at = queue.pop()
            close = np.abs(table[rest] - table[at]).max(axis=1) <= max_bits
            close[close] = np.bitwise_count(unsigned[rest[close]] ^ unsigned[at]) <= max_bits
            reached, rest = rest[close].tolist(), rest[~close]
            queue += reached
            links += [{"u": int(bits[root]), "v": int(bits[i])} for i in reached]
    return links


def near_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(u, v)``: links that connect all ``fingerprint`` values within ``max_bits`` bits.

    Not every near pair is a row, but near fingerprints are always connected.  A bucket
    holds different fingerprints that share most of their bits, so its size is bounded by
    the free bits and not by the number of documents.
    """
    keys = F.pandas_udf(lambda f: pd.Series(list(join_keys(f.to_numpy(), max_bits))), "array<long>")
    linked = F.pandas_udf(lambda buckets: pd.Series([bucket_links(b, max_bits) for b in buckets]),
                          "array<struct<u: long, v: long>>")
    buckets = (distinct.select("fingerprint", F.explode(keys("fingerprint")).alias("key"))
               .groupBy("key").agg(F.collect_list("fingerprint").alias("bucket")).where(F.size("bucket") > 1))
    return buckets.select(F.explode(linked("bucket")).alias("link")).select("link.u", "link.v").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; a component is
    everything reachable over links and is named by its smallest id.  Copies share a
    fingerprint and are handled as one.  An empty table gives no rows; other columns are
    ignored.
    """
    rows = cut(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = cut(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    parts = connected_components(near_links(distinct, max_bits)).withColumnRenamed("vertex", "fingerprint")
    parts = distinct.join(parts, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written out first, so that both sides of the last join are plain exchanges and a
    # fingerprint shared by very many documents can be split.
    named = cut(parts.join(names, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
