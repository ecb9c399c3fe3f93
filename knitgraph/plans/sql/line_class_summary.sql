SELECT file, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
  count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
  count(*) FILTER (WHERE kind = 'edge') AS edge_lines,
  count(*) FILTER (WHERE kind = 'edge' AND TRY_CAST(t1 AS BIGINT) = TRY_CAST(t2 AS BIGINT)) AS loops
FROM classified GROUP BY file
