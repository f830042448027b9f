, days AS (SELECT DISTINCT s.employee_id, CAST(d AS DATE) AS day
           FROM silver s, generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
           WHERE s.vacation_end >= s.vacation_start),
dd AS (SELECT employee_id, COUNT(*) AS n FROM days GROUP BY ALL)
SELECT s.employee_id, COUNT(*) AS periods,
       CAST(COALESCE(SUM(vacation_days) FILTER (WHERE vacation_days > 0), 0) AS BIGINT) AS summed_days,
       CAST(COALESCE(ANY_VALUE(dd.n), 0) AS BIGINT) AS distinct_days
FROM silver s LEFT JOIN dd ON s.employee_id = dd.employee_id
GROUP BY s.employee_id
