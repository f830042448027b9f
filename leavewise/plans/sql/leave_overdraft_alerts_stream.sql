WITH arrivals AS (SELECT employee_id, employee_name, department, vacation_start, vacation_end, COALESCE(absences, 0) AS absences,
                    status, MIN(received_at) AS first_received
             FROM leave_records GROUP BY ALL),
days AS (SELECT employee_id, year(vacation_start) AS year, first_received,
                SUM(date_diff('day', vacation_start, vacation_end) + 1 - absences) AS days
         FROM arrivals
         WHERE employee_id IS NOT NULL AND date_diff('day', vacation_start, vacation_end) + 1 - absences >= 0 GROUP BY ALL),
totals AS (SELECT *, SUM(days) OVER (PARTITION BY employee_id, year ORDER BY first_received) AS taken FROM days)
SELECT e.employee_id, e.year, e.granted_days, CAST(MIN(t.taken) AS BIGINT) AS taken_days, MIN(t.first_received) AS overdrawn_at
FROM totals t JOIN leave_entitlements e ON t.employee_id = e.employee_id AND t.year = e.year
WHERE t.taken > e.granted_days GROUP BY ALL
