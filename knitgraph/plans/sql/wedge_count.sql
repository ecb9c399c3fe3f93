SELECT CAST(count(*) AS BIGINT) AS wedges FROM wedges
