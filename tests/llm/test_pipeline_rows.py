"""Documents whose ids are missing or repeated.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_benchmark_passages, keep_one_of_near_copies
from knitgraph.llm.corpus_queries import benchmark_contamination


def made_up_text(seed: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(40))


A, B, C, D, E = map(made_up_text, range(5))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, E)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, A), (1, E), (None, B), (None, f"{C} {E}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(1, A), (1, A), (None, B), (None, B), (None, C), (7, C), (5, C), (3, D), (3, A), (None, E)]
    kept = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, A), (None, B), (5, C), (3, D), (None, E)], key=str)


def test_benchmark_passages_are_found_row_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = drop_benchmark_passages(spark, docs, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, A), (None, B)], key=str)
    found = benchmark_contamination(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit) for r in found) == [("1", 40, 0), ("1", 40, 40), ("None", 40, 0), ("None", 80, 40)]
