, days AS (SELECT s.employee_id, CAST(d AS DATE) AS day
           FROM silver s, generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
           WHERE s.vacation_end >= s.vacation_start)
SELECT employee_id, CAST(year(day) AS INTEGER) AS year,
       CAST(COUNT(*) FILTER (WHERE isodow(day) <= 5) AS BIGINT) AS weekday_days,
       CAST(COUNT(*) FILTER (WHERE isodow(day) >= 6) AS BIGINT) AS weekend_days
FROM days GROUP BY ALL
