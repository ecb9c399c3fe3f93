-- Shared definitions over the edge_lines table: line classes, raw edges, the simple
-- graph, degrees, degree order, wedges, triangles (in id order, independent of the
-- degree order) and local clustering.
WITH parsed AS (
  SELECT line_id, file, line_no, line,
         regexp_extract(line, '^[ \t\n\r\f]*([^ \t\n\r\f]+)', 1) AS t1,
         regexp_extract(line, '^[ \t\n\r\f]*[^ \t\n\r\f]+[ \t\n\r\f]+([^ \t\n\r\f]+)', 1) AS t2
  FROM edge_lines),
classified AS (
  SELECT *,
         CASE WHEN t1 = '' THEN 'blank'
              WHEN starts_with(t1, '#') OR starts_with(t1, '%') THEN 'comment'
              WHEN regexp_full_match(t1, '-?[0-9]+') AND regexp_full_match(t2, '-?[0-9]+')
                   AND TRY_CAST(t1 AS BIGINT) IS NOT NULL AND TRY_CAST(t2 AS BIGINT) IS NOT NULL
                THEN 'edge'
              ELSE 'malformed' END AS kind
  FROM parsed),
raw AS (
  SELECT line_id, CAST(t1 AS BIGINT) AS src, CAST(t2 AS BIGINT) AS dst
  FROM classified WHERE kind = 'edge'),
edges AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM raw WHERE src <> dst),
degrees AS (
  SELECT vertex, count(*) AS degree
  FROM (SELECT u AS vertex FROM edges UNION ALL SELECT v FROM edges) ends
  GROUP BY vertex),
edge_degrees AS (
  SELECT u, v, a.degree AS u_degree, b.degree AS v_degree
  FROM edges JOIN degrees a ON a.vertex = u JOIN degrees b ON b.vertex = v),
oriented AS (
  SELECT CASE WHEN u_degree <= v_degree THEN u ELSE v END AS src,
         CASE WHEN u_degree <= v_degree THEN v ELSE u END AS dst
  FROM edge_degrees),
wedges AS (
  SELECT least(a.dst, b.dst) AS u, greatest(a.dst, b.dst) AS v, a.src AS center
  FROM oriented a JOIN oriented b ON a.src = b.src AND a.dst < b.dst),
triangles AS (
  SELECT bc.u, bc.v, ab.u AS center
  FROM edges ab JOIN edges bc ON bc.u = ab.v
  JOIN edges ac ON ac.u = ab.u AND ac.v = bc.v),
vertex_triangles AS (
  SELECT vertex, count(*) AS triangles
  FROM (SELECT u AS vertex FROM triangles UNION ALL SELECT v FROM triangles
        UNION ALL SELECT center FROM triangles) corners
  GROUP BY vertex),
with_zeros AS (
  SELECT vertex, degree, coalesce(triangles, 0) AS triangles,
         CASE WHEN degree < 2 THEN NULL
              ELSE CAST(coalesce(triangles, 0) AS DOUBLE) * 2
                   / (CAST(degree AS DOUBLE) * (CAST(degree AS DOUBLE) - 1)) END AS coefficient
  FROM degrees LEFT JOIN vertex_triangles USING (vertex)),
clustering AS (
  SELECT vertex, coefficient FROM with_zeros WHERE triangles >= 1)
