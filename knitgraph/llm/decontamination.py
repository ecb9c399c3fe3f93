"""Benchmark passages in training text, found by winnowing.

A text's k-grams of words are hashed and, in every window of consecutive k-grams, the
smallest hash is kept as a fingerprint.  Two texts that share a passage of
``window_words`` words have a whole window in common and so keep the same fingerprint in
it.  Fingerprints of documents and benchmark items are joined, and each hit is extended to
the words around it and compared word by word: nothing is reported on a hash alone.

Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAM = 5
_POSITION_BITS = 28
_NOT_IN_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, in order; none for NULL."""
    inner = F.btrim(text, F.lit(_NOT_IN_WORDS))
    return F.when(F.length(inner) > 0, F.split(inner, _BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def _range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _grams(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` words with its position in the low bits, so that equal
    hashes are told apart by position and the smallest is the leftmost."""
    def gram(at: Column) -> Column:
        parts = [F.get(hashes, at + i) for i in range(size)]
        return F.shiftleft(F.xxhash64(F.lit(size), *parts), _POSITION_BITS).bitwiseOR(at.cast("long"))

    return F.transform(_range(F.size(hashes) - (size - 1)), gram)


def fingerprints(texts: DataFrame, short_lengths: list[int], window_words: int, only_own: bool) -> DataFrame:
    """One row per fingerprint of ``texts`` (id, words): ``id, words, size, gram, at``.

    ``size`` is the length of the shared passage that the fingerprint stands for:
    ``window_words``, or one of ``short_lengths`` for items that are shorter than that.  A
    short passage is a window of a single gram.  With ``only_own`` a short text has only the
    fingerprint of its own length, as an item does.
    """
    windows = window_words - _GRAM + 1
    hashed = texts.select("id", "words", F.transform("words", lambda w: F.xxhash64(F.lower(w))).alias("hashes"))
    rows = hashed.select("id", "words", "hashes", _grams(F.col("hashes"), _GRAM).alias("grams"))

    def smallest(at: Column) -> Column:
        return F.least(*[F.get(F.col("grams"), at + i) for i in range(windows)])

    kept = F.array_distinct(F.transform(_range(F.size("grams") - (windows - 1)), smallest))

    def sized(grams: Column, length: int) -> Column:
        return F.transform(grams, lambda g: F.struct(F.lit(length).alias("size"), g.alias("gram")))

    found = [sized(kept, window_words)]
    for length in short_lengths:
        own = _grams(F.col("hashes"), length)
        if only_own:
            own = F.when(F.size("words") == length, own)
        found.append(F.coalesce(sized(own, length), F.array().cast("array<struct<size:int,gram:bigint>>")))
    rows = rows.select("id", "words", F.explode(F.concat(*found)).alias("f"))
    return rows.select("id", "words", "f.size", F.shiftrightunsigned("f.gram", _POSITION_BITS).alias("gram"),
                       F.col("f.gram").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int").alias("at"))


def _passage(from_words: Column, at: Column, size: Column) -> Column:
    """The ``size`` words from position ``at`` as one string, A to Z in lower case."""
    return F.translate(F.array_join(F.slice(from_words, at + 1, size), " "), _UPPER, _LOWER)


def _small(df: DataFrame, most: int) -> DataFrame:
    """``df`` to be broadcast if it has at most ``most`` rows, else to be joined by shuffling."""
    return F.broadcast(df) if df.count() <= most else df


def benchmark_hits(docs: DataFrame, items: DataFrame, window_words: int = 10,
                   broadcast_rows: int = 1_000_000) -> DataFrame:
    """``doc_id, at, size, item_id``: every place where a window of an item occurs.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``.  A
    window is ``window_words`` consecutive words of an item; an item with fewer words is one
    window, and one without words has none.  ``at`` counts words from 0.
    """
    stored = items.select(F.col("item_id").alias("id"), words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window_words))
    passages = (stored.where(F.size("words") > 0)
                .select("id", "words", size.alias("size"), F.explode(_range(F.size("words") - size + 1)).alias("at"))
                .select(F.col("id").alias("item_id"), "size", _passage(F.col("words"), F.col("at"), F.col("size")).alias("passage"))
                .distinct())
    short = sorted(r[0] for r in passages.where(F.col("size") < window_words).select("size").distinct().collect())
    known = fingerprints(stored, short, window_words, only_own=True).select("size", "gram").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), words(F.col("text")).alias("words"))
    met = fingerprints(texts, short, window_words, only_own=False).join(_small(known, broadcast_rows), ["size", "gram"])
    # A shared passage holds its fingerprint's gram: look at every start that allows that.
    reach = F.when(F.col("size") == window_words, window_words - _GRAM).otherwise(0)
    first, last = F.greatest(F.lit(0), F.col("at") - reach), F.least(F.col("at"), F.size("words") - F.col("size"))
    around = (met.where(last >= first).select("id", "words", "size", F.explode(F.sequence(first, last)).alias("at"))
              .select(F.col("id").alias("doc_id"), "at", "size", _passage(F.col("words"), F.col("at"), F.col("size")).alias("passage"))
              .distinct())
    return around.join(_small(passages, broadcast_rows), ["size", "passage"]).select("doc_id", "at", "size", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, id_col: str = "doc_id") -> DataFrame:
    """``id, n_words, n_hit, item_ids`` for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and ``item_ids``
    lists the items concerned, as sorted strings.  A NULL or empty text has no words; rows
    that repeat an id, or have none, are judged together; repeated items count once.
    """
    # Inside a structure a NULL id equals another one and so finds its hits.
    docs = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc_id"), "text")
    hits = benchmark_hits(docs, items, window_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "size")).alias("places"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["size"] - 1)))
    hits = hits.select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "item_ids")
    return (docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits, "doc_id", "left")
            .select(F.col("doc_id.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
