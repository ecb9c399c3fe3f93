SELECT least(r.src, r.dst) AS u, greatest(r.src, r.dst) AS v, min(c.file) AS first_file
FROM raw r JOIN classified c USING (line_id)
WHERE r.src <> r.dst GROUP BY 1, 2
