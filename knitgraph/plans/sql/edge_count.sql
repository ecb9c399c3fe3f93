SELECT CAST(count(*) AS BIGINT) AS edges FROM edges
