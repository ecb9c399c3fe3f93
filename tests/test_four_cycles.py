"""Four-cycles and vertex numbers on small graphs."""

import itertools
import random

import pytest
from pyspark.errors import AnalysisException

from conftest import assert_same_rows
from graphs import KITE, edges_df, star
from knitgraph.operators.four_cycles import item_four_cycles
from knitgraph.plans.file_jobs import export_numbered


@pytest.mark.parametrize("seed", range(3))
def test_four_cycles_by_brute_force(spark, seed):
    """Item 0 is held by everyone, holder 0 holds everything, and ids of both sides overlap."""
    rng = random.Random(seed)
    held = {(0, i) for i in range(12)} | {(h, 0) for h in range(15)} | {(rng.randrange(15), rng.randrange(12)) for _ in range(40)}
    cycles = dict.fromkeys(range(12), 0)
    for a, b in itertools.combinations(range(12), 2):
        for g, h in itertools.combinations(range(15), 2):
            if {(g, a), (g, b), (h, a), (h, b)} <= held:
                cycles[a] += 1
                cycles[b] += 1
    rows = sorted(held) * 2 + [(None, 1), (1, None)]
    got = item_four_cycles(spark.createDataFrame(rows, "holder long, item long")).collect()
    assert_same_rows(got, [(i, n) for i, n in cycles.items() if n])


def test_no_four_cycles(spark):
    held = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3)], "holder long, item long")
    assert item_four_cycles(held).isEmpty()
    assert item_four_cycles(held.limit(0)).isEmpty()


def test_numbered_export(spark, tmp_path):
    pairs = KITE + [(a + 2 ** 40, b + 2 ** 40) for a, b in star(6)]
    degree = {v: sum(v in p for p in pairs) for p in pairs for v in p}
    number = {v: i + 1 for i, v in enumerate(sorted(degree, key=lambda v: (-degree[v], v)))}
    want = [tuple(n for n, _ in ends) + tuple(v for _, v in ends) for p in pairs for ends in [sorted((number[v], v) for v in p)]]
    out = str(tmp_path)
    assert_same_rows(export_numbered(edges_df(spark, pairs), out).collect(), want)
    with pytest.raises(AnalysisException):
        export_numbered(edges_df(spark, pairs), out)
    export_numbered(edges_df(spark, pairs), out, "overwrite")
    lines = [line for part in (tmp_path / "dictionary").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(lines) == sorted(f"{n}\t{v}" for v, n in number.items())
