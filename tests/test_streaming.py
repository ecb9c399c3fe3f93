"""Streaming ingest and the incremental edge-state merge equal the batch answers."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest

from knitgraph.operators import edge_state as S
from knitgraph.streaming.edge_state_merge import latest_version, present_pairs, start_merge
from knitgraph.streaming.ingest import EVENT_SCHEMA, read_ingested, start_ingest


def made_up_events(seed=5, n=400):
    """Made-up edge events: random pairs, late arrivals, copies and invalid rows."""
    rnd = random.Random(seed)
    t0 = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        a, b = rnd.randrange(12), rnd.randrange(12)
        when = t0 + datetime.timedelta(minutes=rnd.randrange(5000))
        late = rnd.random() < 0.2
        arrive = when + datetime.timedelta(hours=rnd.randrange(1, 40) if late else 0, seconds=1)
        op = "add" if rnd.random() < 0.7 else "remove"
        rows.append((i, a, b, op, when, arrive, "api"))
    # The same instant for an add and the remove that undoes it: order by event id.
    rows.append((n, 1, 2, "add", t0, t0, "api"))
    rows.append((n + 1, 2, 1, "remove", t0, t0, "api"))
    rows.append((n + 2, None, 3, "add", t0, t0, "api"))
    rows.append((n + 3, 4, 5, "upsert", t0, t0, "api"))
    rows.append((n + 4, 4, 5, None, t0, t0, None))
    copies = [rows[j] for j in rnd.sample(range(n), 30)]
    return sorted(rows + copies, key=lambda r: r[5])


@pytest.fixture(scope="module")
def event_files(spark):
    rows = made_up_events()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunk = len(rows) // 4 + 1
    for k in range(4):
        part = rows[k * chunk:(k + 1) * chunk]
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/source/part={k}")
    all_rows = spark.createDataFrame(rows, EVENT_SCHEMA)
    return root, all_rows


def test_ingest_exactly_once(spark, event_files):
    root, all_rows = event_files
    q = start_ingest(spark, f"{root}/source", f"{root}/events", f"{root}/quarantine",
                     f"{root}/ingest-ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in read_ingested(spark, f"{root}/events").collect())
    want = sorted(tuple(r) for r in S.valid_events(all_rows).collect())
    assert got == want
    # A restart finds nothing new and repeats nothing.
    q = start_ingest(spark, f"{root}/source", f"{root}/events", f"{root}/quarantine",
                     f"{root}/ingest-ck", max_files_per_trigger=1)
    q.awaitTermination()
    assert read_ingested(spark, f"{root}/events").count() == len(want)
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_merge_over_batches_equals_batch_state(spark, event_files):
    root, all_rows = event_files
    q = start_merge(spark, f"{root}/source", f"{root}/state", f"{root}/history",
                    f"{root}/merge-ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in present_pairs(latest_version(spark, f"{root}/state")).collect())
    want = sorted(tuple(r) for r in S.edge_state(S.valid_events(all_rows)).collect())
    assert got == want
    versions = spark.read.parquet(f"{root}/state").select("version").distinct().count()
    assert versions == 4
