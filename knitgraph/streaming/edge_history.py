"""The full history of every edge, kept in a table and corrected as late events arrive.

The table is split by a hash of the pair.  A micro-batch stores its events, works out the
histories of the parts that it touches from all events stored so far, and replaces those
parts.  Doing so again after a stop gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from knitgraph.operators.edge_state import pair_events, valid_events
from knitgraph.streaming.ingest import EVENT_SCHEMA

_PAIR_EVENTS = "u bigint, v bigint, event_time timestamp, event_id bigint, op string, part int, batch_id bigint"
_HISTORY = "u bigint, v bigint, valid_from timestamp, valid_to timestamp, part int"


def stretches(events: DataFrame) -> DataFrame:
    """``(u, v, valid_from, valid_to)``: when each pair was present, from ``pair_events`` rows.

    An add of an absent pair starts a stretch and the next remove ends it; ``valid_to`` is NULL
    while the pair is present.  Stretches without length are left out.
    """
    in_order = Window.partitionBy("u", "v").orderBy("event_time", "event_id")
    before = F.coalesce(F.lag("op").over(in_order), F.lit("remove"))
    changes = events.withColumn("before", before).where(F.col("op") != F.col("before"))
    changes = changes.withColumn("valid_to", F.lead("event_time").over(in_order))
    return (changes.where((F.col("op") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time"))))
            .select("u", "v", F.col("event_time").alias("valid_from"), "valid_to"))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("u", "v"), F.lit(parts)).cast("int")


def start_history(spark: SparkSession, events_path: str, history_path: str, pair_events_path: str,
                  checkpoint_path: str, max_files_per_trigger: int | None = None, parts: int = 64) -> StreamingQuery:
    """Bring the history table up to date with the stored events under ``events_path``.

    ``pair_events_path`` receives the events of every batch.  ``parts`` must stay the same for
    the life of a table.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        own = f"{pair_events_path}/batch_id={batch_id}"
        new = pair_events(valid_events(batch)).withColumn("part", _part(parts))
        new.write.mode("overwrite").parquet(own)
        touched = [r[0] for r in spark.read.parquet(own).select("part").distinct().collect()]  # at most ``parts``
        if not touched:
            return
        known = (spark.read.schema(_PAIR_EVENTS).parquet(pair_events_path)
                 .where((F.col("batch_id") <= batch_id) & F.col("part").isin(touched))
                 .dropDuplicates(["u", "v", "event_time", "event_id"]))
        # One row without a pair stands in every part, so that a part left without
        # stretches is replaced as well.
        marks = spark.createDataFrame([(None, None, None, None, p) for p in touched], _HISTORY)
        (stretches(known).withColumn("part", _part(parts)).unionByName(marks).repartition("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(history_path))

    return (reader.parquet(events_path).writeStream.foreachBatch(fold)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """``(u, v, valid_from, valid_to)`` of the history table."""
    return spark.read.schema(_HISTORY).parquet(history_path).where("u IS NOT NULL").drop("part")
