-- Shared definitions over the edge_events table: valid distinct events, their
-- unordered pairs (loops dropped) numbered in event order, and the state they imply.
WITH ev AS (
  SELECT DISTINCT ON (event_id) *
  FROM edge_events
  WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('add', 'remove')),
pe AS (
  SELECT least(src, dst) AS u, greatest(src, dst) AS v, event_time, event_id, op,
         row_number() OVER (PARTITION BY least(src, dst), greatest(src, dst)
                            ORDER BY event_time, event_id) AS k
  FROM ev WHERE src <> dst),
summary AS (
  SELECT u, v, arg_max(op, k) AS last_op, coalesce(max(k) FILTER (WHERE op = 'remove'), 0) AS last_remove
  FROM pe GROUP BY u, v),
state AS (
  SELECT s.u, s.v, min(p.event_time) AS added_at
  FROM summary s JOIN pe p ON p.u = s.u AND p.v = s.v AND p.op = 'add' AND p.k > s.last_remove
  WHERE s.last_op = 'add' GROUP BY s.u, s.v),
state_triangles AS (
  SELECT ab.u AS a, ab.v AS b, bc.v AS c
  FROM state ab JOIN state bc ON bc.u = ab.v JOIN state ac ON ac.u = ab.u AND ac.v = bc.v),
state_degrees AS (
  SELECT vertex, count(*) AS degree FROM (SELECT u AS vertex FROM state UNION ALL SELECT v FROM state) e
  GROUP BY vertex),
state_vertex_triangles AS (
  SELECT vertex, count(*) AS triangles FROM (
    SELECT a AS vertex FROM state_triangles UNION ALL SELECT b FROM state_triangles
    UNION ALL SELECT c FROM state_triangles) t GROUP BY vertex)
