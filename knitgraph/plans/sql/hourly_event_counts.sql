-- prelude: events
SELECT h.window_start, h.adds, h.removes, v.vertices FROM (
  SELECT date_trunc('hour', event_time) AS window_start,
         count(*) FILTER (WHERE op = 'add') AS adds, count(*) FILTER (WHERE op = 'remove') AS removes
  FROM ev GROUP BY 1) h
JOIN (
  SELECT window_start, count(DISTINCT id) AS vertices FROM (
    SELECT date_trunc('hour', event_time) AS window_start, src AS id FROM ev
    UNION ALL SELECT date_trunc('hour', event_time), dst FROM ev) x GROUP BY 1) v
USING (window_start)
