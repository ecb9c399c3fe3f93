SELECT CAST(count(*) // 2 AS BIGINT) AS edges, corr(a, b) AS assortativity FROM (
  SELECT CAST(u_degree AS DOUBLE) AS a, CAST(v_degree AS DOUBLE) AS b FROM edge_degrees
  UNION ALL SELECT CAST(v_degree AS DOUBLE), CAST(u_degree AS DOUBLE) FROM edge_degrees) o
