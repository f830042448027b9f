SELECT CAST(COUNT(*) FILTER (WHERE hours < 0) AS BIGINT) AS negative_rows,
       CAST(COUNT(hours) AS BIGINT) AS checked_rows
FROM periods
