-- prelude: events
, days AS (
  SELECT CAST(unnest(generate_series(min(event_time)::DATE::TIMESTAMP, max(event_time)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM ev),
present AS (
  SELECT day, u, v FROM days JOIN pe ON event_time::DATE <= day
  GROUP BY day, u, v HAVING arg_max(op, k) = 'add'),
closed AS (
  SELECT ab.day, count(*) AS triangles
  FROM present ab JOIN present bc ON bc.day = ab.day AND bc.u = ab.v
  JOIN present ac ON ac.day = ab.day AND ac.u = ab.u AND ac.v = bc.v GROUP BY ab.day),
sizes AS (SELECT day, count(*) AS edges FROM present GROUP BY day)
SELECT day, coalesce(edges, 0) AS edges, coalesce(triangles, 0) AS triangles
FROM days LEFT JOIN sizes USING (day) LEFT JOIN closed USING (day)
