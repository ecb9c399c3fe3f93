SELECT s.u, s.v, s.common,
  CAST(s.common AS DOUBLE) / CAST(s.u_degree + s.v_degree - s.common AS DOUBLE) AS jaccard
FROM (SELECT e.u, e.v, e.u_degree, e.v_degree, CAST(count(t.a) AS BIGINT) AS common
  FROM edge_degrees e LEFT JOIN (
    SELECT center AS a, u AS b FROM triangles UNION ALL SELECT center, v FROM triangles
    UNION ALL SELECT u, v FROM triangles) t ON t.a = e.u AND t.b = e.v
  GROUP BY e.u, e.v, e.u_degree, e.v_degree) s
