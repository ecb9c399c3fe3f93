SELECT vertex, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
  SELECT src AS vertex, 1 AS o, 0 AS i FROM (SELECT DISTINCT src, dst FROM raw WHERE src <> dst) a
  UNION ALL
  SELECT dst, 0, 1 FROM (SELECT DISTINCT src, dst FROM raw WHERE src <> dst) b) x
GROUP BY vertex
