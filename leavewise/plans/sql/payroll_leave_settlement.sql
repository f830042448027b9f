, known AS (SELECT CAST(employee_id AS INTEGER) AS employee_id, vacation_start, vacation_end, MIN(received_at) AS arrived
           FROM leave_records
           WHERE employee_id IS NOT NULL AND date_diff('day', vacation_start, vacation_end) + 1 >= COALESCE(absences, 0)
           GROUP BY ALL),
day AS (SELECT employee_id, CAST(d AS DATE) AS day, MIN(arrived) AS arrived
        FROM known, generate_series(CAST(vacation_start AS TIMESTAMP), CAST(vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
        GROUP BY ALL)
SELECT employee_id, CAST(GREATEST(date_trunc('month', day), date_trunc('month', arrived)) AS DATE) AS payroll_month,
       CAST(date_trunc('month', day) AS DATE) AS leave_month, COUNT(*) AS leave_days
FROM day GROUP BY ALL
