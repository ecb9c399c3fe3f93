"""Triangles in the order of their links.  The events are made up."""

import datetime
import itertools
import random

from conftest import assert_same_rows
from knitgraph.operators.edge_state import edge_starts
from knitgraph.operators.rapid_triangles import rapid_triangles
from knitgraph.streaming.ingest import EVENT_SCHEMA

START = datetime.datetime(2026, 3, 1)


def linked(spark, adds):
    """Starts of pairs added at given seconds, event ids in list order."""
    rows = [(i, a, b, "add", at, at, "api") for i, (a, b, s) in enumerate(adds) for at in [START + datetime.timedelta(seconds=s)]]
    return edge_starts(spark.createDataFrame(rows, EVENT_SCHEMA))


def names(frame):
    return [(r.introducer, r.first_contact) for r in frame.collect()]


def test_the_limit_is_included(spark):
    starts = linked(spark, [(1, 2, 0), (2, 3, 5), (3, 1, 10)])
    assert names(rapid_triangles(starts, 10)) == [(2, 1)]
    assert names(rapid_triangles(starts, 9)) == []


def test_event_ids_settle_equal_times(spark):
    assert names(rapid_triangles(linked(spark, [(3, 1, 0), (1, 2, 0), (2, 3, 0)]), 0)) == [(1, 3)]
    assert names(rapid_triangles(linked(spark, [(2, 3, 0), (1, 2, 0), (3, 1, 0)]), 0)) == [(2, 3)]


def test_against_brute_force_with_a_hub(spark):
    rng = random.Random(3)
    pairs = {(0, i) for i in range(1, 30)} | {tuple(sorted(rng.sample(range(30), 2))) for _ in range(120)}
    adds = [(a, b, rng.randint(0, 50)) for a, b in sorted(pairs)]
    at = {(a, b): (s, i) for i, (a, b, s) in enumerate(adds)}
    want = []
    for corners in itertools.combinations(range(30), 3):
        sides = list(itertools.combinations(corners, 2))
        if all(side in at for side in sides):
            first, _, last = sorted(sides, key=at.get)
            if at[last][0] - at[first][0] <= 20:
                introducer = (set(corners) - set(last)).pop()
                contact = (set(first) - {introducer}).pop()
                want.append((*corners, *[START + datetime.timedelta(seconds=at[s][0]) for s in (first, last)], introducer, contact))
    assert len(want) > 20
    assert_same_rows(rapid_triangles(linked(spark, adds), 20).collect(), want)


def test_starts_are_worked_out_once(spark, tmp_path):
    linked(spark, [(1, 2, 0), (2, 3, 5), (3, 1, 10)]).write.parquet(str(tmp_path / "starts"))
    found = rapid_triangles(spark.read.parquet(str(tmp_path / "starts")), 10)
    assert found.inputFiles() == []  # what is left to do doesn't go back to the stored rows
    assert names(found) == [(2, 1)]
