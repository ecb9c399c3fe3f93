SELECT vertex, count(*) AS degree
FROM (SELECT src AS vertex FROM raw UNION ALL SELECT dst FROM raw) ends GROUP BY vertex
