"""The undirected edge set implied by a stream of ``add`` / ``remove`` events.

Events of one unordered pair are ordered by event time, ties by event id; the pair is
present when its last event is an add.  Arrival order never matters, so late events
take effect at their event time.  Every step is a keyed aggregate with map-side
combine, so a pair or vertex with a huge share of the events never lands in one group
unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPS = ("add", "remove")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour).cast("bigint") * hour)


def is_valid_event(src: Column, dst: Column, op: Column) -> Column:
    return src.isNotNull() & dst.isNotNull() & op.isNotNull() & op.isin(*OPS)


def valid_events(events: DataFrame) -> DataFrame:
    """Valid events with redelivered copies removed (one row per event id)."""
    ok = is_valid_event(F.col("src"), F.col("dst"), F.col("op"))
    return events.where(ok).dropDuplicates(["event_id"])


def invalid_events(events: DataFrame) -> DataFrame:
    """Events with a NULL end, a NULL op or an unknown op."""
    ok = is_valid_event(F.col("src"), F.col("dst"), F.col("op"))
    return events.where(~ok | ok.isNull())


def pair_events(events: DataFrame) -> DataFrame:
    """Events as ``(u, v, event_time, event_id, op)`` on unordered pairs; loops dropped."""
    return (events.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"),
                    "event_time", "event_id", "op"))


def edge_state(events: DataFrame, before=None) -> DataFrame:
    """Present pairs ``(u, v, added_at)`` after the valid, distinct ``events``.

    ``added_at`` is the event time of the pair's start, see :func:`edge_starts`.
    """
    return edge_starts(events, before).select("u", "v", F.col("start.event_time").alias("added_at"))


def edge_starts(events: DataFrame, before=None) -> DataFrame:
    """Present pairs ``(u, v, start)``, with event time and id of the add that started each.

    ``before`` (a timestamp literal or string) keeps only events with an earlier event
    time.  A pair starts with the earliest add since which it stayed present: the first
    add after its last remove.
    """
    pe = pair_events(events)
    if before is not None:
        pe = pe.where(F.col("event_time") < F.lit(before).cast("timestamp"))
    key = F.struct("event_time", "event_id")
    last = (pe.groupBy("u", "v")
            .agg(F.max(F.struct("event_time", "event_id", "op")).alias("last"),
                 F.max(F.when(F.col("op") == "remove", key)).alias("last_remove"))
            .where(F.col("last.op") == "add"))
    adds = pe.where(F.col("op") == "add").select("u", "v", key.alias("k"))
    since = (adds.join(last.select("u", "v", "last_remove"), ["u", "v"])
             .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove")))
             .groupBy("u", "v").agg(F.min("k").alias("start")))
    return since


def daily_spans(events: DataFrame, first_day, last_day) -> DataFrame:
    """``(u, v, start, end)``: stretches of UTC days in [first_day, last_day] at whose ends a pair was present.

    Each pair's events are first reduced to its last event per day (a partial
    aggregate); a window over those few rows per pair (at most one per day) then
    stretches every add until the day before the pair's next change.
    """
    pe = pair_events(events).withColumn("day", utc_day(F.col("event_time")))
    per_day = (pe.groupBy("u", "v", "day")
               .agg(F.max(F.struct("event_time", "event_id", "op")).alias("last")))
    w = Window.partitionBy("u", "v").orderBy("day")
    # An add after an add goes on with the same stretch.
    changes = (per_day.select("u", "v", "day", F.col("last.op").alias("op"), F.lag("last.op").over(w).alias("before"))
               .where(~F.col("op").eqNullSafe(F.col("before"))))
    spans = (changes.select("u", "v", "day", "op", F.lead("day").over(w).alias("next_day"))
             .where(F.col("op") == "add"))
    end = F.coalesce(F.date_sub("next_day", 1), F.lit(last_day).cast("date"))
    start = F.greatest("day", F.lit(first_day).cast("date"))
    return spans.where(start <= end).select("u", "v", start.alias("start"), end.alias("end"))
