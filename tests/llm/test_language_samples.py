"""Dictionaries of languages whose texts are mostly copies.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from knitgraph.llm.language import learn_dictionaries


def test_copies_do_not_thin_out_a_dictionary(spark):
    rnd = random.Random(1)
    different = [(lang, " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(40)))
                 for lang in ("aa", "bb") for _ in range(200)]
    copies = spark.range(40_000).select(F.lit("bb").alias("lang"), F.lit("one text " * 30).alias("text"))
    docs = spark.createDataFrame(different, "lang string, text string").unionByName(copies)
    found = learn_dictionaries(docs, dictionary_bytes=8192, piece_chars=200)
    assert {lang: len(words) for lang, words in found.items()} == {"aa": 8192, "bb": 8192}
    assert list(found) == ["bb", "aa"]
