SELECT row_number() OVER (ORDER BY degree DESC, vertex) AS rank, vertex, degree
FROM degrees ORDER BY degree DESC, vertex LIMIT 100
