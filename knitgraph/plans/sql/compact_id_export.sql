, numbers AS (SELECT vertex, row_number() OVER (ORDER BY degree DESC, vertex) AS number FROM degrees)
SELECT least(a.number, b.number) AS low_number, greatest(a.number, b.number) AS high_number,
       CASE WHEN a.number < b.number THEN u ELSE v END AS low_vertex,
       CASE WHEN a.number < b.number THEN v ELSE u END AS high_vertex
FROM edges JOIN numbers a ON a.vertex = u JOIN numbers b ON b.vertex = v
