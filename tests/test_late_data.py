"""Data that arrives out of order, twice or after a stop, and graphs at the edge of a formula."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from knitgraph.operators.degrees import attach_degrees, degrees
from knitgraph.plans import edge_jobs, metric_jobs
from knitgraph.plans.incremental import load_files
from knitgraph.streaming.ingest import EVENT_SCHEMA, read_ingested, start_ingest

LINES = "line_id bigint, file string, line_no bigint, line string"


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _event(number: int, day: int, arrival: int):
    # Made up for the test.
    return (number, number, number + 1, "add", datetime.datetime(2026, 3, day), datetime.datetime(2026, 3, arrival), "api")


def test_files_out_of_arrival_order_keep_every_event(spark, folder):
    files = [[_event(1, 1, 1)], [_event(2, 19, 20), _event(1, 1, 20)], [_event(3, 21, 21)], [_event(4, 4, 5), _event(2, 19, 6)]]

    def ingest():
        start_ingest(spark, f"{folder}/source", f"{folder}/events", f"{folder}/bad", f"{folder}/progress",
                     max_files_per_trigger=1).awaitTermination()

    for number, rows in enumerate(files):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/source/part={number}")
        ingest()
    ingest()
    assert sorted(r.event_id for r in read_ingested(spark, f"{folder}/events").collect()) == [1, 2, 3, 4]


def test_batch_replayed_after_a_stop_keeps_every_event_once(spark, folder):
    from knitgraph.streaming.ingest import _batch_writer

    write = _batch_writer(f"{folder}/events", f"{folder}/bad")
    first = spark.createDataFrame([_event(1, 1, 1), _event(2, 2, 2)], EVENT_SCHEMA)
    second = spark.createDataFrame([_event(2, 2, 3), _event(3, 3, 3)], EVENT_SCHEMA)
    for number, batch in ((0, first), (1, second), (1, second)):
        write(batch, number)
    assert sorted(r.event_id for r in read_ingested(spark, f"{folder}/events").collect()) == [1, 2, 3]


def test_late_file_with_a_smaller_name_takes_over_its_pairs(spark, folder):
    late = [(1, "a.txt", 1, "2 1"), (2, "a.txt", 2, "5 6")]
    early = [(3, "b.txt", 1, "1 2"), (4, "b.txt", 2, "3 4"), (5, "b.txt", 3, "x y")]
    load_files(spark, spark.createDataFrame(early, LINES), folder)
    both = spark.createDataFrame(early + late, LINES)
    want = [(1, 2, "a.txt"), (3, 4, "b.txt"), (5, 6, "a.txt")]
    assert sorted(map(tuple, load_files(spark, both, folder).collect())) == want
    assert sorted(map(tuple, load_files(spark, both, folder).collect())) == want
    assert spark.read.parquet(f"{folder}/loaded").count() == 2


def _tables(spark, folder, edges, metrics=()):
    lines = [(i, "f", i, f"{a} {b}") for i, (a, b) in enumerate(edges)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/edge_lines.parquet")
    rows = [(i, "degree", "part-0", f"{v}\t{d}") for i, (v, d) in enumerate(metrics)]
    spark.createDataFrame(rows, "line_id bigint, metric string, file string, line string").write.parquet(
        f"{folder}/metric_lines.parquet")


def test_vertex_with_conflicting_stored_degrees_is_left_out(spark, folder):
    _tables(spark, folder, [(1, 2), (2, 3)], [(1, 1), (2, 5), (2, 6), (3, 4), (9, 2)])
    got = sorted(map(tuple, metric_jobs.stored_degree_drift(spark, folder).collect()))
    assert got == [(3, 4.0, 1), (9, 2.0, None)]


def test_assortativity_of_a_regular_graph_is_undefined(spark, folder):
    _tables(spark, folder, [(1, 2), (2, 3), (3, 1)])
    assert tuple(edge_jobs.degree_assortativity(spark, folder).first()) == (3, None)


def test_hub_edges_are_split_over_tasks(spark):
    from pyspark.sql import functions as F

    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        n = F.col("id")
        edges = spark.range(0, 200_000, 1, 16).select(
            F.when(n % 3 == 0, -1).otherwise(n).cast("bigint").alias("u"), (n + 1_000_000).alias("v"))
        joined = attach_degrees(edges, degrees(edges))
        assert joined.agg(F.max("u_degree")).first()[0] == 66_667
        joined.write.format("noop").mode("overwrite").save()
        counted = joined.withColumn("task", F.spark_partition_id()).where("u = -1").groupBy("task").count()
        assert counted.agg(F.max("count")).first()[0] < 66_667
        rows = joined.select("u", "v", "u_degree", "v_degree")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
