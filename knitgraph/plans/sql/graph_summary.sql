SELECT l.*, e.edges, e.vertices, e.max_degree, w.wedges, t.triangles FROM
 (SELECT count(*) AS lines,
   count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
   count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
   count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
   count(*) FILTER (WHERE kind = 'edge') AS edge_lines,
   count(*) FILTER (WHERE kind = 'edge' AND TRY_CAST(t1 AS BIGINT) = TRY_CAST(t2 AS BIGINT)) AS loops
  FROM classified) l,
 (SELECT CAST(coalesce(sum(degree), 0) // 2 AS BIGINT) AS edges, count(*) AS vertices, max(degree) AS max_degree FROM degrees) e,
 (SELECT CAST(count(*) AS BIGINT) AS wedges FROM wedges) w,
 (SELECT CAST(count(*) AS BIGINT) AS triangles FROM triangles) t
