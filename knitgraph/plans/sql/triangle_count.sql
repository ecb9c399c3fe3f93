SELECT CAST(count(*) AS BIGINT) AS triangles FROM triangles
