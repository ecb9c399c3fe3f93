-- prelude: events
SELECT (SELECT count(*) FROM state) AS edges, (SELECT count(*) FROM state_triangles) AS triangles
