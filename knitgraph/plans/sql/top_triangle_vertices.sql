SELECT row_number() OVER (ORDER BY triangles DESC, vertex) AS rank, vertex, triangles, degree, coefficient
FROM with_zeros WHERE triangles >= 1 ORDER BY triangles DESC, vertex LIMIT 100
