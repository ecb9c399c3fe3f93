SELECT src AS vertex, list(dst ORDER BY dst) AS neighbors FROM oriented GROUP BY src
