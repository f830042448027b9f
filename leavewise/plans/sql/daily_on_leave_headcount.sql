, days AS (SELECT s.department, s.employee_id, CAST(d AS DATE) AS day
           FROM silver s, generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
           WHERE s.vacation_end >= s.vacation_start)
SELECT day AS leave_date, department, COUNT(DISTINCT employee_id) AS employees
FROM days GROUP BY ALL
