SELECT t.triangles, d.triples,
  CASE WHEN d.triples = 0 THEN NULL ELSE 3.0 * t.triangles / d.triples END AS transitivity
FROM (SELECT CAST(count(*) AS BIGINT) AS triangles FROM triangles) t,
     (SELECT CAST(coalesce(sum(degree * (degree - 1) // 2), 0) AS BIGINT) AS triples FROM degrees) d
