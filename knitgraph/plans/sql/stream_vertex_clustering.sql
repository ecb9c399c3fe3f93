-- prelude: events
SELECT vertex, CAST(triangles AS DOUBLE) * 2 / (CAST(degree AS DOUBLE) * (CAST(degree AS DOUBLE) - 1)) AS coefficient
FROM state_vertex_triangles JOIN state_degrees USING (vertex)
