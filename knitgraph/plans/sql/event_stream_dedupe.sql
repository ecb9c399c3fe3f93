-- prelude: events
SELECT event_id, src, dst, op, event_time, ingest_time, source FROM ev
