"""Degrees, triangles, clustering and hourly activity of the evolving graph, kept as events arrive.

A micro-batch works out which pairs it makes appear or vanish, and from those how the degrees
and triangle counts of their vertices change.  Changes are numbers that add up, so nothing
stored is ever rewritten: each batch adds its own rows to every table, and a metric is the sum
of its rows.  A late event is a change like any other.  A batch that is run again after a stop
replaces its own rows and reads only those of earlier batches, so nothing counts twice.

Tables under the folder, each in parts by a hash of its key:

* ``pairs``      latest event of each pair in the batch
* ``edges``      pairs that appeared (1) or vanished (-1)
* ``metrics``    changes of degree and triangles per vertex
* ``hours``      events by hour, and the vertices that an hour had not seen before
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from knitgraph.operators import triangles as TR
from knitgraph.operators.clustering import coefficient
from knitgraph.operators.edge_state import pair_events, utc_hour_start, valid_events
from knitgraph.plans.tables import read_if_written
from knitgraph.streaming.ingest import EVENT_SCHEMA

_LAST = "last struct<event_time: timestamp, event_id: bigint, op: string>"
SCHEMAS = {
    "pairs": f"u bigint, v bigint, {_LAST}",
    "edges": "u bigint, v bigint, change bigint",
    "metrics": "vertex bigint, degree bigint, triangles bigint",
    "hours": "window_start timestamp, vertex bigint, adds bigint, removes bigint",
}
_KEYS = {"pairs": ["u", "v"], "edges": ["u", "v"], "metrics": ["vertex"], "hours": ["window_start", "vertex"]}


class MetricTables:
    """The tables under ``path``; ``parts`` must stay the same for the life of a folder."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.spark, self.path, self.parts = spark, path, parts

    def _part(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*_KEYS[name]), F.lit(self.parts)).cast("int")

    def read(self, name: str, before: int | None = None, touched_by: DataFrame | None = None) -> DataFrame:
        """Rows of the batches earlier than ``before``, from the parts with the keys of ``touched_by``."""
        schema = SCHEMAS[name] + ", batch_id bigint, part int"
        rows = read_if_written(self.spark, f"{self.path}/{name}", schema)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if touched_by is not None:
            touched = touched_by.select(self._part(name).alias("part")).distinct().collect()  # at most ``parts``
            rows = rows.where(F.col("part").isin([r.part for r in touched]))
        return rows

    def add(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows and return them as stored."""
        own = f"{self.path}/{name}/batch_id={batch_id}"
        (rows.withColumn("part", self._part(name)).repartition("part")
         .write.mode("overwrite").partitionBy("part").parquet(own))
        stored = read_if_written(self.spark, own, SCHEMAS[name] + ", part int")
        return stored.drop("part")

    def edges(self, before: int | None = None) -> DataFrame:
        """``(u, v)``: the pairs present."""
        return self.read("edges", before).groupBy("u", "v").agg(F.sum("change").alias("n")).where("n > 0").select("u", "v")

    def vertices(self) -> DataFrame:
        """``(vertex, degree, triangles, coefficient)`` of every vertex that has an edge."""
        total = (self.read("metrics").groupBy("vertex")
                 .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles")).where("degree > 0"))
        return total.withColumn("coefficient", coefficient(F.col("triangles"), F.col("degree")))

    def hours(self) -> DataFrame:
        """``(window_start, adds, removes, vertices)`` of every hour with events."""
        return self.read("hours").groupBy("window_start").agg(
            F.sum("adds").alias("adds"), F.sum("removes").alias("removes"), F.count("vertex").alias("vertices"))


def _edge_changes(tables: MetricTables, events: DataFrame, batch_id: int) -> DataFrame:
    """Store the pairs whose presence the batch changes, as 1 or -1."""
    latest = F.max(F.struct("event_time", "event_id", "op")).alias("last")
    new = tables.add("pairs", pair_events(events).groupBy("u", "v").agg(latest), batch_id)
    known = tables.read("pairs", batch_id, touched_by=new).join(new.select("u", "v"), ["u", "v"], "left_semi")
    old = known.groupBy("u", "v").agg(F.max("last").alias("old"))
    both = new.join(old, ["u", "v"], "left")

    def present(event: Column) -> Column:
        return F.coalesce(event["op"] == "add", F.lit(False)).cast("long")

    change = present(F.greatest("old", "last")) - present(F.col("old"))
    return tables.add("edges", both.select("u", "v", change.alias("change")).where("change != 0"), batch_id)


def _metric_changes(tables: MetricTables, changed: DataFrame, batch_id: int) -> DataFrame:
    """How degrees and triangle counts change with the edges.

    The edges of a triangle that comes or goes all have an end in common with a changed one, so
    triangles are counted among such edges only, as they were before and as they are now.
    """
    ends = changed.select(F.explode(F.array("u", "v")).alias("vertex"), "change")
    degrees = ends.groupBy("vertex").agg(F.sum("change").alias("degree")).withColumn("triangles", F.lit(0).cast("long"))
    touched = ends.select("vertex").distinct()
    before = tables.edges(before=batch_id)
    near = (before.join(touched.withColumnRenamed("vertex", "u"), "u", "left_semi").select("u", "v")
            .unionByName(before.join(touched.withColumnRenamed("vertex", "v"), "v", "left_semi").select("u", "v")).distinct())
    now = (near.join(changed.where("change < 0"), ["u", "v"], "left_anti")
           .unionByName(changed.where("change > 0").select("u", "v")))

    def credited(edges: DataFrame, sign: int) -> DataFrame:
        return TR.vertex_triangles(edges).select("vertex", F.lit(0).cast("long").alias("degree"), (F.col("triangles") * sign).alias("triangles"))

    return (degrees.unionByName(credited(near, -1)).unionByName(credited(now, 1)).groupBy("vertex")
            .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles")).where("degree != 0 OR triangles != 0"))


def _hour_changes(tables: MetricTables, events: DataFrame, batch_id: int) -> DataFrame:
    """Events by hour in rows without a vertex, and a row for every vertex new to its hour."""
    hour = utc_hour_start(F.col("event_time")).alias("window_start")
    none = F.lit(0).cast("long")
    counts = events.groupBy(hour).agg(F.count_if(F.col("op") == "add").alias("adds"), F.count_if(F.col("op") == "remove").alias("removes"))
    seen = events.select(hour, F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    new = seen.join(tables.read("hours", batch_id, touched_by=seen).select("window_start", "vertex"), ["window_start", "vertex"], "left_anti")
    return (counts.withColumn("vertex", F.lit(None).cast("long"))
            .unionByName(new.withColumn("adds", none).withColumn("removes", none)))


def start_metrics(spark: SparkSession, events_path: str, tables: MetricTables, checkpoint_path: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the tables up to date with the ingested events under ``events_path``.

    The events must be free of redelivered copies, as the ingest stores them.  Started again
    with the same folders, the stream goes on after the last batch that it finished.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        events = valid_events(batch).persist()
        changed = _edge_changes(tables, events, batch_id)
        tables.add("metrics", _metric_changes(tables, changed, batch_id), batch_id)
        tables.add("hours", _hour_changes(tables, events, batch_id), batch_id)
        events.unpersist()

    return (reader.parquet(events_path).writeStream.foreachBatch(fold)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
