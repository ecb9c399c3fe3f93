-- standalone
WITH trimmed AS (
  SELECT line_id, metric, file, line, string_split(regexp_replace(line, '[ \r]+$', ''), chr(9)) AS f
  FROM metric_lines),
parsed AS (
  SELECT line_id, metric, file, line,
         CASE WHEN len(f) = 2 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                   AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
              THEN true ELSE false END AS ok,
         TRY_CAST(f[1] AS BIGINT) AS vertex, TRY_CAST(f[2] AS DOUBLE) AS value
  FROM trimmed),
valid AS (SELECT line_id, metric, vertex, value FROM parsed WHERE ok),
summary AS (
  SELECT vertex,
         count(*) FILTER (WHERE metric = 'degree') AS degree_lines,
         count(*) FILTER (WHERE metric = 'triangles') AS triangle_lines,
         min(value) FILTER (WHERE metric = 'degree') AS d_min, max(value) FILTER (WHERE metric = 'degree') AS d_max,
         min(value) FILTER (WHERE metric = 'triangles') AS t_min, max(value) FILTER (WHERE metric = 'triangles') AS t_max
  FROM valid GROUP BY vertex)
SELECT vertex, CASE WHEN d_min * (d_min - 1) = 0 THEN NULL ELSE t_min * 2 / (d_min * (d_min - 1)) END AS coefficient
FROM summary WHERE degree_lines > 0 AND triangle_lines > 0 AND d_min = d_max AND t_min = t_max
