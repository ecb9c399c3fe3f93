SELECT d.vertex, d.degree, n.neighbor_degree FROM degrees d JOIN (
  SELECT x, avg(CAST(dy AS DOUBLE)) AS neighbor_degree FROM (
    SELECT u AS x, v_degree AS dy FROM edge_degrees UNION ALL SELECT v, u_degree FROM edge_degrees) a
  GROUP BY x) n ON n.x = d.vertex
