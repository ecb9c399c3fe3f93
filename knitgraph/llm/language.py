"""Language identification by compression.

A text is encoded once per language by Zstandard primed with a raw-content dictionary of
that language; the language whose dictionary gives the fewest bytes wins.  The text is
reduced to lower-case letters first and encoded in pieces, so that a long text keeps
depending on the dictionaries and not on what it has taught the encoder itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knitgraph.llm.common import stable_share

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_RESULT = "best string, language string, score double, margin double"


def letters_only(text: str) -> str:
    """Lower-case letters of ``text``, all else turned into single spaces."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       dictionary_bytes: int = 1 << 16, piece_chars: int = 800,
                       seed: int = 7) -> dict[str, bytes]:
    """One raw-content dictionary per language of ``labelled``.

    Each dictionary is filled with pieces of ``piece_chars`` characters from a sample of
    the language's texts and is at most ``dictionary_bytes`` long: that is the bound on
    what reaches the driver.  Rows without text or language are left out; repeated
    pieces count once, also for the size of the sample, so that copies do not thin it out.
    The most common language comes first.  No labelled rows give no dictionaries.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    middle = F.greatest(F.lit(1), ((F.length("text") - piece_chars) / 2).cast("int"))
    rows = rows.select("lang", F.col("text").substr(middle, F.lit(piece_chars)).alias("piece"))
    repeats = rows.groupBy("lang", F.xxhash64("piece").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counted = repeats.groupBy("lang").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different")).collect()
    sizes = {r["lang"]: r["n"] for r in counted}
    if not sizes:
        return {}
    wanted = 3 * dictionary_bytes // piece_chars
    rate = F.create_map(*[F.lit(x) for r in sorted(counted) for x in (r["lang"], min(1.0, wanted / r["different"]))])
    pieces = (rows.where(stable_share(F.xxhash64("piece"), seed) < rate[F.col("lang")]).distinct()
              .orderBy(F.xxhash64("piece", F.lit(seed)), "lang").limit(2 * wanted * len(sizes)).collect())
    found: dict[str, list[bytes]] = {}
    for row in pieces:
        found.setdefault(row["lang"], []).append(letters_only(row["piece"]).encode())
    common_first = sorted(found, key=lambda lang: (-sizes[lang], lang))
    # The encoder takes no dictionary under eight bytes.
    return {lang: b" ".join(found[lang])[:dictionary_bytes].ljust(8) for lang in common_first}


def _encoder(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A Zstandard encoder that looks for matches of four letters and more: shorter words
    of a language then count, which the default levels for small inputs overlook."""
    how = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=3, window_log=18, hash_log=15,
        chain_log=15, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


def _encoded_sizes(text: bytes, encoders: list, piece_bytes: int) -> np.ndarray:
    total = np.zeros(len(encoders))
    for start in range(0, len(text), piece_bytes):
        piece = text[start:start + piece_bytes]
        total += [len(e.compress(piece)) for e in encoders]
    return total


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01,
                      piece_bytes: int = 4096) -> Column:
    """``best, language, score, margin`` for each text.

    ``best`` is the language that encodes the text in the fewest bytes (ties go to the
    dictionary listed first) and ``margin`` how many more bytes, as a share, the runner-up needs.
    ``language`` is ``best`` unless the margin is below ``min_margin``: such a text is
    rejected and its ``language`` is NULL.  ``score`` is between 0 and 1 and grows with
    the margin.  A text that is NULL or has no letter gives ``und`` with score 0.
    """
    names = list(dictionaries)

    @F.pandas_udf(_RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = [_encoder(dictionaries[name]) for name in names]
        for texts in batches:
            rows = []
            for text in texts:
                letters = letters_only(text) if text else ""
                if not names or not any(map(str.isalpha, letters)):  # "½" is no letter
                    rows.append((UNDETERMINED, None, 0.0, 0.0))
                    continue
                sizes = _encoded_sizes(letters.encode("utf-8", "replace"), encoders, piece_bytes)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
                score = float(1 / (1 + np.exp(-(others / sizes[best] - 1) / 0.02).sum()))
                rows.append((names[best], names[best] if margin >= min_margin else None, score, margin))
            yield pd.DataFrame(rows, columns=["best", "language", "score", "margin"])

    return identify(text)
