-- prelude: events
SELECT CAST(event_time AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS late_events,
  max(floor((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000))::BIGINT AS max_lag_seconds
FROM ev GROUP BY CAST(event_time AS DATE)
