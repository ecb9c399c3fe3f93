"""Jobs over the edge change stream (the edge_events table), computed as batch plans.

Each job reads every stored event, keeps valid distinct events and derives the edge
set from the last event of each pair, so the result equals what the incremental jobs
in ``knitgraph.streaming`` maintain.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators import clustering as C
from knitgraph.operators import degrees as D
from knitgraph.operators import edge_state as S
from knitgraph.operators import triangles as TR
from knitgraph.operators.combine import side_by_side
from knitgraph.operators.edges import both_directions
from knitgraph.operators.link_prediction import learn_links, predict_links
from knitgraph.operators.rapid_triangles import rapid_triangles as triangles_within
from knitgraph.operators.snapshots import daily_totals
from knitgraph.operators.structure import _cut
from knitgraph.plans.tables import table
from knitgraph.session import fresh_dir
from knitgraph.streaming.daily_components import load_new_days, read_changes, store_arrivals
from knitgraph.streaming.edge_history import read_history, start_history
from knitgraph.streaming.edge_state_merge import latest_version, present_pairs, start_merge
from knitgraph.streaming.graph_metrics import MetricTables, start_metrics
from knitgraph.streaming.ingest import read_ingested, start_ingest

# The instant at which edge_snapshot_as_of reconstructs the edge set.
SNAPSHOT_AT = datetime.datetime(2026, 3, 15, tzinfo=datetime.timezone.utc)
# The start of the last week for triadic_closure_rate.
LAST_WEEK_FROM = datetime.datetime(2026, 3, 22, tzinfo=datetime.timezone.utc)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct events of the edge_events table."""
    return S.valid_events(table(spark, data_dir, "edge_events"))


def _present(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    return S.edge_state(events(spark, data_dir), before).select("u", "v")


def edge_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current edge table ``(u, v, added_at)`` after all events."""
    return S.edge_state(events(spark, data_dir))


def edge_snapshot_as_of(spark: SparkSession, data_dir: str, at=SNAPSHOT_AT) -> DataFrame:
    """The edge set as it stood at ``at`` (events with an earlier event time)."""
    return _present(spark, data_dir, at)


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.degrees(_present(spark, data_dir))


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _present(spark, data_dir)
    return side_by_side(D.count_rows(g, "edges"), TR.triangle_total(g))


def stream_vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _present(spark, data_dir)
    deg = D.degrees(g)
    return C.local_clustering(TR.vertex_triangles(g, deg), deg)


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: adds, removes and distinct vertices touched."""
    ev = events(spark, data_dir).select(
        S.utc_hour_start(F.col("event_time")).alias("window_start"), "op", "src", "dst")
    ends = ev.select("window_start", F.explode(F.array(
        F.struct(F.col("src").alias("id"), (F.col("op") == "add").cast("int").alias("a"),
                 (F.col("op") == "remove").cast("int").alias("r")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("a"), F.lit(0).alias("r")))).alias("e"))
    return ends.groupBy("window_start").agg(
        F.sum("e.a").cast("bigint").alias("adds"),
        F.sum("e.r").cast("bigint").alias("removes"),
        F.count_distinct("e.id").alias("vertices"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time: events, events over an hour late, largest lag."""
    ev = events(spark, data_dir)
    lag = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return (ev.select(S.utc_day(F.col("event_time")).alias("day"), lag.alias("lag"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("lag") > 3_600_000_000, 1)).alias("late_events"),
                F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds")))


def daily_triangle_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges and triangles present at the end of every UTC day of the event range.

    Every pair is held once with the days on which it was present, not once a day.  The day
    range is one scalar aggregate.
    """
    ev = events(spark, data_dir)
    first_day, last_day = ev.agg(F.min(S.utc_day(F.col("event_time"))),
                                 F.max(S.utc_day(F.col("event_time")))).first()
    if first_day is None:
        return spark.createDataFrame([], "day date, edges bigint, triangles bigint")
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_day), F.lit(last_day))).alias("day"))
    return daily_totals(_cut(S.daily_spans(ev, first_day, last_day)), days)


def triadic_closure_rate(spark: SparkSession, data_dir: str,
                         since=LAST_WEEK_FROM) -> DataFrame:
    """Share of pairs new since ``since`` whose ends already had a common neighbour.

    For each new pair only the neighbours of its lower-degree end are scanned, so a
    new edge at a hub costs the other end's degree, not the hub's.
    """
    ev = events(spark, data_dir)
    s0 = S.edge_state(ev, since).select("u", "v")
    s1 = S.edge_state(ev).select("u", "v")
    new = s1.join(s0, ["u", "v"], "left_anti")
    deg0 = D.degrees(s0)
    du = deg0.select(F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = deg0.select(F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    sized = new.join(du, "u", "left").join(dv, "v", "left")
    both_known = F.col("du").isNotNull() & F.col("dv").isNotNull()
    u_small = F.col("du") <= F.col("dv")
    probe = sized.where(both_known).select(
        "u", "v",
        F.when(u_small, F.col("u")).otherwise(F.col("v")).alias("near"),
        F.when(u_small, F.col("v")).otherwise(F.col("u")).alias("far"))
    arcs0 = both_directions(s0)
    via = probe.join(arcs0.select(F.col("x").alias("near"), F.col("y").alias("w")), "near")
    closing = (via.join(arcs0.select(F.col("x").alias("far"), F.col("y").alias("w")),
                        ["far", "w"], "left_semi")
               .select("u", "v").distinct())
    counts = side_by_side(D.count_rows(new, "new_edges"), D.count_rows(closing, "closing_edges"))
    return counts.select("new_edges", "closing_edges",
                         F.try_divide(F.col("closing_edges").cast("double"),
                                      F.col("new_edges").cast("double")).alias("rate"))


def rapid_triangles(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    """Groups of three that linked up within a week, and who introduced the other two."""
    return triangles_within(S.edge_starts(events(spark, data_dir)), within_days * 86_400)


def daily_component_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex whose group of linked vertices changed, day by day as events arrived."""
    base = fresh_dir(spark, "daily-components")
    store_arrivals(events(spark, data_dir), f"{base}/arrivals")
    load_new_days(spark, f"{base}/arrivals", f"{base}/changes")
    return read_changes(spark, f"{base}/changes")


def event_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored events as a stream, exactly once, and return the event table.

    Runs the ingest stream to the end of the available input into a fresh folder
    under the shared working folder; rerunning with the same folders resumes.
    """
    base = fresh_dir(spark, "event-ingest")
    query = start_ingest(spark, f"{data_dir.rstrip('/')}/edge_events.parquet",
                         f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{base}/events")


def streamed_edge_state(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The current edge table maintained by the incremental merge stream.

    Ingests the events, then folds them micro-batch by micro-batch into stored pair
    summaries, and returns the present pairs of the newest state version.
    """
    base = fresh_dir(spark, "edge-state")
    ingest = start_ingest(spark, f"{data_dir.rstrip('/')}/edge_events.parquet",
                          f"{base}/events", f"{base}/quarantine", f"{base}/ingest-checkpoint")
    ingest.awaitTermination()
    merge = start_merge(spark, f"{base}/events", f"{base}/state", f"{base}/history",
                        f"{base}/merge-checkpoint", max_files_per_trigger)
    merge.awaitTermination()
    return present_pairs(latest_version(spark, f"{base}/state"))


def edge_history(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """When every pair was present, from the history table that a stream keeps.

    Ingests the events first, which quarantines the invalid ones.
    """
    base = fresh_dir(spark, "edge-history")
    start_ingest(spark, f"{data_dir.rstrip('/')}/edge_events.parquet", f"{base}/events", f"{base}/quarantine",
                 f"{base}/ingest-checkpoint").awaitTermination()
    start_history(spark, f"{base}/events", f"{base}/history", f"{base}/pair-events", f"{base}/history-checkpoint",
                  max_files_per_trigger).awaitTermination()
    return read_history(spark, f"{base}/history")


def link_prediction(spark: SparkSession, data_dir: str, learn_at=SNAPSHOT_AT, predict_at=LAST_WEEK_FROM) -> DataFrame:
    """Chance that absent pairs with common neighbours will be joined, as seen at ``predict_at``.

    Learned from the pairs joined between ``learn_at`` and ``predict_at``; ``added_later`` tells
    which were joined by the end of the events, to judge the predictions by.
    """
    ev = events(spark, data_dir)
    earlier, now = [_cut(S.edge_state(ev, at).select("u", "v")) for at in (learn_at, predict_at)]
    later = S.edge_state(ev).select("u", "v", F.lit(True).alias("added_later"))
    return (predict_links(now, learn_links(earlier, now)).join(later, ["u", "v"], "left")
            .withColumn("added_later", F.coalesce("added_later", F.lit(False))))


def _followed_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> MetricTables:
    """Ingest the events and fold them into fresh metric tables, batch by batch."""
    base = fresh_dir(spark, "graph-metrics")
    start_ingest(spark, f"{data_dir.rstrip('/')}/edge_events.parquet", f"{base}/events", f"{base}/quarantine",
                 f"{base}/ingest-checkpoint").awaitTermination()
    tables = MetricTables(spark, f"{base}/metrics")
    start_metrics(spark, f"{base}/events", tables, f"{base}/checkpoint", max_files_per_trigger).awaitTermination()
    return tables


def streamed_vertex_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Degree, triangles and clustering of every vertex of the current graph, kept as events arrive."""
    return _followed_metrics(spark, data_dir, max_files_per_trigger).vertices()


def streamed_hourly_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Adds, removes and vertices touched in every hour, kept as events arrive."""
    return _followed_metrics(spark, data_dir, max_files_per_trigger).hours()
