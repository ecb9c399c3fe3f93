"""Groups of linked vertices kept current as each day's events arrive.

What is stored is a table of changes, in a folder per day.  Vertices that were linked once stay
together, so a component's name, its smallest vertex id, only ever falls, and a vertex's current
component is the smallest that it ever had.  A day's new pairs are contracted to pairs of stored
components first: only components that a new pair touches are searched, whatever their size.

Loading a day reads the changes of earlier days and replaces its own, so a day may be loaded
again.  Days are loaded in order; after a stop, the last stored day, which may be incomplete, is
loaded once more.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators.edge_state import pair_events, utc_day
from knitgraph.operators.structure import _cut, connected_components
from knitgraph.plans.tables import read_if_written

_CHANGES = "vertex bigint, old_component bigint, new_component bigint, day date"


def store_arrivals(events: DataFrame, path: str) -> None:
    """Write the pairs that valid, distinct ``events`` add, in folders by the UTC day they arrived."""
    added = pair_events(events.where("op = 'add'").withColumn("event_time", F.col("ingest_time")))
    (added.select("u", "v", utc_day(F.col("event_time")).alias("day")).distinct()
     .repartition("day", F.pmod(F.xxhash64("u", "v"), F.lit(16)))
     .write.mode("overwrite").partitionBy("day").parquet(path))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """``(day, vertex, old_component, new_component)`` of all days loaded so far."""
    changes = read_if_written(spark, path, _CHANGES)
    return (spark.createDataFrame([], _CHANGES) if changes is None else changes).select(
        "day", "vertex", "old_component", "new_component")


def load_day(pairs: DataFrame, path: str, day: datetime.date) -> None:
    """Bring the components under ``path`` up to date with the pairs ``(u, v)`` that arrived on ``day``."""
    earlier = read_changes(pairs.sparkSession, path).where(F.col("day") < F.lit(day))
    current = earlier.groupBy("vertex").agg(F.min("new_component").alias("component"))
    touched = pairs.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    # A new vertex is a component of its own at first.
    named = _cut(touched.join(current, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component"), F.col("component").isNull().alias("new")))
    links = (pairs.join(named.select(F.col("vertex").alias("u"), F.col("component").alias("a")), "u")
             .join(named.select(F.col("vertex").alias("v"), F.col("component").alias("b")), "v")
             .where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")))
    merged = connected_components(links).select(F.col("vertex").alias("component"), F.col("component").alias("new_component"))
    moved = current.join(merged.where("new_component < component"), "component").select(
        "vertex", F.col("component").alias("old_component"), "new_component")
    arrived = named.where("new").join(merged, "component").select(
        "vertex", F.lit(None).cast("long").alias("old_component"), "new_component")
    moved.unionByName(arrived).write.mode("overwrite").parquet(f"{path}/day={day.isoformat()}")


def load_new_days(spark: SparkSession, arrivals_path: str, path: str) -> None:
    """Load every day of the stored arrivals from the last one loaded on."""
    arrivals = read_if_written(spark, arrivals_path, "u bigint, v bigint, day date")
    if arrivals is None:
        return
    last = read_changes(spark, path).agg(F.max("day")).first()[0] or datetime.date.min
    days = [row.day for row in arrivals.select("day").distinct().orderBy("day").collect()]
    for day in days:
        if day >= last:
            load_day(arrivals.where(F.col("day") == F.lit(day)).select("u", "v"), path, day)
