"""Metrics kept batch by batch against a plain replay of all events.  The events are made up."""

import datetime
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from knitgraph.operators import degrees as D
from knitgraph.operators import edge_state as S
from knitgraph.operators import triangles as TR
from knitgraph.streaming import graph_metrics
from knitgraph.streaming.graph_metrics import MetricTables, start_metrics
from knitgraph.streaming.ingest import EVENT_SCHEMA


def made_up_events(spark, n, seed):
    """Adds and removes among few vertices, vertex 0 a hub, in an order that has nothing to do with time."""
    rng, start = random.Random(seed), datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        at = start + datetime.timedelta(minutes=rng.randint(0, 400))
        rows.append((i, 0 if rng.random() < .3 else rng.randint(0, 11), rng.randint(0, 11), rng.choice(["add", "add", "remove"]), at, at, "api"))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_late_removes_and_a_restart_equal_a_replay(spark, monkeypatch):
    events, root = made_up_events(spark, 240, seed=4), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = MetricTables(spark, f"{root}/metrics", parts=3)

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{root}/events")

    def follow():
        start_metrics(spark, f"{root}/events", tables, f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()

    thirds = F.pmod(F.xxhash64("event_id"), F.lit(3))
    deliver(events.where(thirds == 0))
    follow()
    deliver(events.where(thirds == 1))
    # The second batch stops after it has stored its edges, and is run again.
    with monkeypatch.context() as broken:
        broken.setattr(graph_metrics, "_hour_changes", None)
        with pytest.raises(Exception, match="NoneType"):
            follow()
    deliver(events.where(thirds == 2))
    follow()

    present = S.edge_state(events).select("u", "v")
    assert_same_rows(tables.edges().collect(), present.collect())
    want = (D.degrees(present).join(TR.vertex_triangles(present), "vertex", "left")
            .select("vertex", "degree", F.coalesce("triangles", F.lit(0))))
    assert_same_rows(tables.vertices().select("vertex", "degree", "triangles").collect(), want.collect())
    hour = S.utc_hour_start(F.col("event_time")).alias("hour")
    ends = events.select(hour, F.explode(F.array("src", "dst")).alias("x")).groupBy("hour").agg(F.count_distinct("x").alias("n"))
    ops = events.groupBy(hour).agg(F.count_if(F.col("op") == "add"), F.count_if(F.col("op") == "remove"))
    assert_same_rows(tables.hours().collect(), ops.join(ends, "hour").collect())
