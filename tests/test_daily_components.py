"""Components kept day by day against a recount after every day.  The pairs are made up."""

import datetime
import random
import tempfile

from conftest import assert_same_rows
from knitgraph.operators.structure import connected_components
from knitgraph.streaming import daily_components
from knitgraph.streaming.ingest import EVENT_SCHEMA

DAY = datetime.date(2026, 3, 1)


def arriving(spark, days):
    """One add per pair, arriving at noon of its day; a remove, which must not part anything; and a loop."""
    rows = []
    for number, pairs in enumerate(days):
        at = datetime.datetime.combine(DAY, datetime.time(12)) + datetime.timedelta(days=number)
        rows += [(len(rows) + i, b, a, "add", at - datetime.timedelta(days=2), at, "api") for i, (a, b) in enumerate(pairs)]
        rows.append((len(rows), *pairs[0], "remove", at, at, "api"))
        rows.append((len(rows), 99, 99, "add", at, at, "api"))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_equals_a_recount_after_every_day(spark):
    rng, root = random.Random(8), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = [[tuple(sorted(rng.sample(range(-5, 40), 2))) for _ in range(9)] for _ in range(4)]
    daily_components.store_arrivals(arriving(spark, days[:2]), f"{root}/early")
    daily_components.load_new_days(spark, f"{root}/early", f"{root}/changes")
    daily_components.store_arrivals(arriving(spark, days), f"{root}/all")
    daily_components.load_new_days(spark, f"{root}/all", f"{root}/changes")

    want, before = [], {}
    for number in range(len(days)):
        so_far = spark.createDataFrame(sum(days[:number + 1], []), "u long, v long").distinct()
        now = {r.vertex: r.component for r in connected_components(so_far).collect()}
        want += [(DAY + datetime.timedelta(days=number), v, before.get(v), c) for v, c in now.items() if before.get(v) != c]
        before = now
    stored = daily_components.read_changes(spark, f"{root}/changes")
    assert_same_rows(stored.collect(), want)

    # An earlier day loaded again changes nothing.
    again = spark.createDataFrame(days[1], "u long, v long")
    daily_components.load_day(again, f"{root}/changes", DAY + datetime.timedelta(days=1))
    assert_same_rows(daily_components.read_changes(spark, f"{root}/changes").collect(), want)


def test_nothing_has_arrived(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily_components.load_new_days(spark, f"{root}/none", f"{root}/changes")
    assert daily_components.read_changes(spark, f"{root}/changes").isEmpty()
