SELECT line_id, least(src, dst) AS u, greatest(src, dst) AS v FROM raw
