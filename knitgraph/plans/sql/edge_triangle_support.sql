SELECT u, v, CAST(count(t.center) AS BIGINT) AS support
FROM edges LEFT JOIN (
  SELECT center AS a, u AS b, v AS center FROM triangles
  UNION ALL SELECT center, v, u FROM triangles
  UNION ALL SELECT u, v, center FROM triangles) t ON t.a = edges.u AND t.b = edges.v
GROUP BY u, v
