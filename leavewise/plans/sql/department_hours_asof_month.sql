WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM generate_series(
    (SELECT date_trunc('month', MIN(received_at)) FROM leave_records),
    (SELECT date_trunc('month', MAX(received_at)) FROM leave_records), INTERVAL 1 MONTH) g(m)
),
b AS (
  SELECT DISTINCT m.month, CAST(l.employee_id AS INTEGER) AS employee_id, l.employee_name, l.department,
         l.vacation_start, l.vacation_end, COALESCE(l.absences, 0) AS absences, l.status
  FROM months m JOIN leave_records l ON l.received_at < m.month + INTERVAL 1 MONTH
  WHERE l.employee_id IS NOT NULL OR l.employee_name IS NOT NULL OR l.department IS NOT NULL
     OR l.vacation_start IS NOT NULL OR l.vacation_end IS NOT NULL OR l.absences IS NOT NULL OR l.status IS NOT NULL
),
s AS (
  SELECT month, department, CAST((date_diff('day', vacation_start, vacation_end) + 1 - absences) * 8 AS DOUBLE) AS hours
  FROM b WHERE employee_id IS NOT NULL
)
SELECT month AS asof_month, department, SUM(hours) AS total_hours, COUNT(*) AS periods
FROM s WHERE hours IS NOT NULL AND hours >= 0
GROUP BY ALL
