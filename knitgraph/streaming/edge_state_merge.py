"""Incremental upkeep of the current edge table from the change stream.

The stored state keeps one summary row per unordered pair ever seen:

* ``last``        the pair's latest event so far, as (event_time, event_id, op)
* ``last_remove`` its latest remove, as (event_time, event_id), or NULL
* ``added_at``    the earliest add time after ``last_remove``, or NULL

so the pair is present when ``last.op`` is ``add``.  A micro-batch is folded in with one
full outer join on the pair.  Summaries compose exactly except in two cases: a late
remove that lands before the stored latest event, and batch adds that may precede the
stored latest remove; both hide adds that no summary lists.  Only those pairs are
rebuilt from the event history, so late events are applied at their event time
whatever the arrival order.

Each micro-batch writes a complete new state version ``<state>/version=N``; a replayed
batch overwrites its own version, and readers take the highest one.  Progress lives in the stream checkpoint, so a restart resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knitgraph.operators.edge_state import is_valid_event, pair_events
from knitgraph.plans.tables import read_if_written
from knitgraph.streaming.ingest import EVENT_SCHEMA

STATE_SCHEMA = ("u bigint, v bigint, "
                "last struct<event_time: timestamp, event_id: bigint, op: string>, "
                "last_remove struct<event_time: timestamp, event_id: bigint>, "
                "added_at timestamp")


def summarise(events: DataFrame) -> DataFrame:
    """Pair summaries of a set of valid events (two keyed aggregates and one join)."""
    pe = pair_events(events)
    key = F.struct("event_time", "event_id")
    head = (pe.groupBy("u", "v")
            .agg(F.max(F.struct("event_time", "event_id", "op")).alias("last"),
                 F.max(F.when(F.col("op") == "remove", key)).alias("last_remove")))
    adds = pe.where(F.col("op") == "add").select("u", "v", key.alias("k"), "event_time")
    first_add = (adds.join(head.select("u", "v", "last_remove"), ["u", "v"])
                 .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove")))
                 .groupBy("u", "v").agg(F.min("event_time").alias("added_at")))
    return head.join(first_add, ["u", "v"], "left").select("u", "v", "last", "last_remove", "added_at")


def merge(old: DataFrame, batch: DataFrame, history: DataFrame) -> DataFrame:
    """Fold the summaries of a batch of valid events into the stored summaries.

    ``history`` holds every valid event seen so far, including the batch; it is only
    read for pairs hit by a late remove.
    """
    new = summarise(batch)
    o = old.select("u", "v", F.col("last").alias("o_last"),
                   F.col("last_remove").alias("o_lr"), F.col("added_at").alias("o_add"))
    n = new.select("u", "v", F.col("last").alias("n_last"),
                   F.col("last_remove").alias("n_lr"), F.col("added_at").alias("n_add"))
    both = o.join(n, ["u", "v"], "full_outer")
    o_key = F.struct(F.col("o_last.event_time"), F.col("o_last.event_id"))
    newer_remove = F.col("n_lr").isNotNull() & (F.col("o_lr").isNull() | (F.col("n_lr") > F.col("o_lr")))
    # A newer remove in the batch that lands before the stored latest event: stored
    # adds after it are not listed in the summary.
    late_remove = F.col("o_last").isNotNull() & newer_remove & (o_key > F.col("n_lr"))
    # The stored remove stays the latest, but the batch's first add might precede it:
    # the batch's adds after the stored remove are not listed in its summary.
    stale_add = (F.col("o_lr").isNotNull() & ~newer_remove & F.col("n_add").isNotNull()
                 & (F.col("n_add") <= F.col("o_lr.event_time")))
    added = (F.when(F.col("o_last").isNull(), F.col("n_add"))
             .when(F.col("n_last").isNull(), F.col("o_add"))
             .when(newer_remove, F.col("n_add"))
             .otherwise(F.least("o_add", "n_add")))
    merged = both.select("u", "v", F.greatest("o_last", "n_last").alias("last"),
                         F.greatest("o_lr", "n_lr").alias("last_remove"),
                         added.alias("added_at"))
    needs_history = both.where(late_remove | stale_add).select("u", "v")
    rebuilt = summarise(history.join(
        needs_history.withColumnRenamed("u", "hu").withColumnRenamed("v", "hv"),
        (F.least("src", "dst") == F.col("hu")) & (F.greatest("src", "dst") == F.col("hv")),
        "left_semi"))
    kept = merged.join(needs_history, ["u", "v"], "left_anti")
    return kept.unionByName(rebuilt)


def present_pairs(state: DataFrame) -> DataFrame:
    """``(u, v, added_at)`` for pairs whose latest event is an add."""
    return state.where(F.col("last.op") == "add").select("u", "v", "added_at")


def latest_version(spark: SparkSession, state_path: str,
                   before: int | None = None) -> DataFrame | None:
    """The newest state version (older than ``before`` if given), or None if none."""
    versions = read_if_written(spark, state_path, STATE_SCHEMA + ", version bigint")
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    top = versions.agg(F.max("version")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("version") == top).drop("version")


def start_merge(spark: SparkSession, events_path: str, state_path: str,
                history_path: str, checkpoint_path: str,
                max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Start the merge stream over deduplicated valid events under ``events_path``.

    ``history_path`` receives every processed event (one folder per batch), which the
    rebuild of late-removed pairs reads.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.option("recursiveFileLookup", "true").parquet(events_path)

    def fold(batch: DataFrame, batch_id: int) -> None:
        ok = is_valid_event(F.col("src"), F.col("dst"), F.col("op"))
        valid = batch.where(ok).dropDuplicates(["event_id"])
        valid.write.mode("overwrite").parquet(f"{history_path}/batch_id={batch_id}")
        # Summaries are idempotent: an event seen twice changes nothing, so replays and
        # redelivered copies need no lookup against the history.
        history = (spark.read.schema(EVENT_SCHEMA + ", batch_id bigint").parquet(history_path)
                   .where(F.col("batch_id") <= batch_id))
        old = latest_version(spark, state_path, before=batch_id)
        state = summarise(valid) if old is None else merge(old, valid, history)
        state.write.mode("overwrite").parquet(f"{state_path}/version={batch_id}")

    writer = (stream.writeStream.foreachBatch(fold)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
