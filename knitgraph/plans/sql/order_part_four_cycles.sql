-- standalone
WITH held AS (
  SELECT DISTINCT l_orderkey AS holder, l_partkey AS part FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
shared AS (
  SELECT a.part, b.part AS other, count(*) AS k
  FROM held a JOIN held b ON a.holder = b.holder AND a.part <> b.part
  GROUP BY a.part, b.part)
SELECT part, CAST(sum(k * (k - 1) // 2) AS BIGINT) AS cycles FROM shared WHERE k > 1 GROUP BY part
