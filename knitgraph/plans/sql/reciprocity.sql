SELECT CAST(count(*) AS BIGINT) AS arcs,
  CAST(count(r.src) AS BIGINT) AS reciprocated,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(r.src) AS DOUBLE) / count(*) END AS reciprocity
FROM (SELECT DISTINCT src, dst FROM raw WHERE src <> dst) a
LEFT JOIN (SELECT DISTINCT src, dst FROM raw WHERE src <> dst) r ON r.src = a.dst AND r.dst = a.src
