SELECT u, v, list(center ORDER BY center) AS centers FROM wedges GROUP BY u, v
