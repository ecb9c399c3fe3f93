"""Daily totals of a changing graph."""

from __future__ import annotations

import datetime
import itertools
import random

from knitgraph.operators.edge_state import daily_spans
from knitgraph.operators.snapshots import daily_totals, triangle_spans

FIRST = datetime.date(2026, 3, 1)


def test_totals_of_pairs_that_come_and_go(spark):
    rnd, events, present, expected = random.Random(3), [], set(), []
    days = [FIRST + datetime.timedelta(days=i) for i in range(12)]
    for day in days:
        for second in range(14):
            a, b = rnd.sample(range(7), 2)
            op = rnd.choice(["add", "add", "remove"])
            events.append((len(events), a, b, op, datetime.datetime.combine(day, datetime.time(second=second))))
            (present.add if op == "add" else present.discard)((min(a, b), max(a, b)))
        triangles = sum({(a, b), (a, c), (b, c)} <= present for a, b, c in itertools.combinations(range(7), 3))
        expected.append((day, len(present), triangles))
    table = spark.createDataFrame(events, "event_id long, src long, dst long, op string, event_time timestamp")
    spans = daily_spans(table, days[0], days[-1])
    found = daily_totals(spans, spark.createDataFrame([(d,) for d in days], "day date"))
    assert sorted(map(tuple, found.collect())) == expected


def test_long_lasting_pairs_are_held_once(spark):
    start = datetime.datetime.combine(FIRST, datetime.time())
    later = start + datetime.timedelta(days=400)
    events = [(1, 1, 2, "add", start), (2, 3, 2, "add", start), (3, 1, 3, "add", start), (4, 2, 1, "add", later)]
    table = spark.createDataFrame(events, "event_id long, src long, dst long, op string, event_time timestamp")
    spans = daily_spans(table, FIRST, later.date())
    assert spans.count() == 3
    assert [tuple(r) for r in triangle_spans(spans).collect()] == [(FIRST, later.date())]
