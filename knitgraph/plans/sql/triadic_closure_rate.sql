-- prelude: events
, earlier AS (
  SELECT u, v FROM pe WHERE event_time < TIMESTAMP '2026-03-22 00:00:00'
  GROUP BY u, v HAVING arg_max(op, k) = 'add'),
arcs AS (SELECT u AS x, v AS y FROM earlier UNION ALL SELECT v, u FROM earlier),
joined AS (SELECT u, v FROM state ANTI JOIN earlier USING (u, v)),
counts AS (
  SELECT (SELECT count(*) FROM joined) AS new_edges,
         (SELECT count(DISTINCT (u, v)) FROM joined JOIN arcs a ON a.x = u JOIN arcs b ON b.x = v AND b.y = a.y) AS closing_edges)
SELECT new_edges, closing_edges, closing_edges / nullif(new_edges, 0)::DOUBLE AS rate FROM counts
