, days AS (SELECT s.department, s.employee_id, CAST(d AS DATE) AS day
           FROM silver s, generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)
           WHERE s.vacation_end >= s.vacation_start),
hc AS (SELECT day, department, COUNT(DISTINCT employee_id) AS employees FROM days GROUP BY ALL),
pk AS (SELECT department, MAX(employees) AS peak FROM hc GROUP BY ALL)
SELECT hc.department, pk.peak AS peak_employees, MIN(hc.day) AS peak_date, COUNT(*) AS peak_days
FROM hc JOIN pk ON hc.department IS NOT DISTINCT FROM pk.department AND hc.employees = pk.peak
GROUP BY hc.department, pk.peak
