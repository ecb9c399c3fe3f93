-- prelude: events
SELECT u, v FROM (
  SELECT u, v, arg_max(op, k) AS last_op FROM pe
  WHERE event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY u, v) WHERE last_op = 'add'
