"""Token ids of a corpus as ORC files that are cheap to read in parts.

Documents are encoded in ascending id order, one row each.  ORC keeps the ids as
run-length encoded integers in stripes that tasks read independently; its row indexes and
Bloom filters on the document id let a reader skip stripes that cannot hold a document.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knitgraph.llm.common import BYTE_LETTERS, RecentlyUsed, kept_by_worker

_WORDS_KEPT = 250_000


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Letters that the tokenizer's lower-casing turns into one letter each.  A run of them is a piece
# of its own, also before a full stop or comma.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,]?)")


class WordEncoder:
    """Encodes whole texts with a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer never joins characters across a space or line end, so each different
    word is encoded once and its ids are reused.  A plain word, letters only, goes straight to
    the merge table; all else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.merge = self.tokenizer.model.tokenize
        self.known = RecentlyUsed(self._encode, _WORDS_KEPT)

    def _encode(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        stem, end = plain.groups()
        low = stem.lower()
        if low != word:
            return self.known[low] + (self.known[end] if end else b"")
        return array("I", [t.id for t in self.merge(low.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text in the machine's byte order."""
        find = self.known.__getitem__
        return [b"".join(map(find, text.replace("\n", " ").split(" "))) for text in texts]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", stripe_bytes: int = 16 << 20) -> None:
    """Encode ``docs`` and write ``doc_id, tokens`` as ORC files under ``path``.

    Rows are in ascending id order over all files, in the order of the files' names.
    ``end_id`` closes every document, so a NULL or empty text gives just that id.  Rows
    that repeat an id are kept, next to each other.  Each range of ids is encoded where it
    is written: only text is shuffled.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(("words", tokenizer_path), lambda: WordEncoder(tokenizer_path))
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [tokens + end for tokens in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["doc_id", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", str(stripe_bytes))
     .option("orc.row.index.stride", "1000").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, tokens`` of the files under ``path``; a filter on ``doc_id`` skips stripes."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document.

    ``start`` counts the ids of all documents before it.  The running sum is taken per
    file and added to the total of the files before; only one row per file is sorted in
    one place.
    """
    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], dtype="int64")

    rows = tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), checksum("tokens").alias("ids_crc32"),
                         F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("files_before"))
    earlier = (Window.partitionBy("file").orderBy("doc_id", "ids_crc32")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("files_before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))
