"""Prefix counts against encoding every prefix with the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from knitgraph.llm.token_budgets import count_tokens, fitting_length, tokens_before

PARTS = ["the", " ", "  ", "\n", "\t", "'re", "'r", "'s", "don't", "é", "ß", "中文", "　", "\x85", "\x1c", "​", "<|endoftext|>",
         "<|endo", "!!", "...", "123", "½", "ing", "tion", "aaaaaa", "=====", "A", "\xa0", "İ", "🙂", "é", "-- ", "word, word."]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_and_every_budget(spark, tokenizer_path):
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(400)] + [None, "a" * 30_000]
    docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, steps string")
    counted = count_tokens(docs, tokenizer_path)
    asked = counted.select("*", tokens_before(F.col("steps"), F.lit(5)).alias("of_five"),
                           fitting_length(F.col("steps"), F.lit(3)).alias("fits")).collect()
    encode = Tokenizer.from_file(tokenizer_path).encode_batch
    assert len(asked) == len(texts)
    for text, row in zip(texts, asked, strict=True):
        text = text or ""
        short = text[:300]
        counts = [len(e.ids) for e in encode([short[:i] for i in range(len(short) + 1)], add_special_tokens=False)]
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(encode([text], add_special_tokens=False)[0].ids)
        assert row.of_five == counts[:6][-1]
        assert row.fits == max(i for i, n in enumerate(counts) if n <= 3)


def test_no_documents(spark, tokenizer_path):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0
