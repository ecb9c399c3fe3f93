"""Exactly-once ingest of the edge change stream.

Events are read as a file stream in whatever order files arrive.  Redelivered copies share
their event id and event time, so each micro-batch drops the ids that earlier batches have
stored for the same days; no event is ever too late.  A batch writes its valid events to
``<table>/batch_id=N/event_day=D`` and its invalid events to the same folders under
``<quarantine>`` with overwrite, so a batch replayed after a failure replaces its own output
and nothing is lost or written twice.  Progress lives in the checkpoint folder; restarting
with the same folders resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knitgraph.operators.edge_state import is_valid_event, utc_day
from knitgraph.plans.tables import read_if_written

EVENT_SCHEMA = ("event_id bigint, src bigint, dst bigint, op string, "
                "event_time timestamp, ingest_time timestamp, source string")
EVENT_COLUMNS = ["event_id", "src", "dst", "op", "event_time", "ingest_time", "source"]


def as_stream_path(path: str) -> str:
    """A file stream needs a folder or a pattern: name a single file by a pattern."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


STORED_SCHEMA = EVENT_SCHEMA + ", batch_id bigint, event_day date"


def _append_new(events: DataFrame, path: str, batch_id: int) -> None:
    """Write the events that no earlier batch has stored under ``path``, one row per id."""
    events = events.select(*EVENT_COLUMNS, utc_day(F.col("event_time")).alias("event_day")).dropDuplicates(["event_id"])
    stored = read_if_written(events.sparkSession, path, STORED_SCHEMA)
    if stored is not None:
        days = [row[0] for row in events.select("event_day").distinct().collect()]
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
        events = events.join(earlier.select("event_id"), "event_id", "left_anti")
    (events.select(*EVENT_COLUMNS, "event_day").write.mode("overwrite").partitionBy("event_day")
     .parquet(f"{path}/batch_id={batch_id}"))


def _batch_writer(table_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        ok = is_valid_event(F.col("src"), F.col("dst"), F.col("op"))
        _append_new(batch.where(ok), table_path, batch_id)
        _append_new(batch.where(~ok | ok.isNull()), quarantine_path, batch_id)
    return write


def start_ingest(spark: SparkSession, source_path: str, table_path: str,
                 quarantine_path: str, checkpoint_path: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from Parquet files under ``source_path``.

    ``source_path`` is a folder or a glob pattern (a single file is read through the
    pattern of its own name).  With ``available_now`` the query processes everything
    present and stops; otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(as_stream_path(source_path))
    writer = (stream.writeStream
              .foreachBatch(_batch_writer(table_path, quarantine_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested event table, one row per distinct valid event."""
    return spark.read.schema(STORED_SCHEMA).parquet(table_path).select(*EVENT_COLUMNS)
