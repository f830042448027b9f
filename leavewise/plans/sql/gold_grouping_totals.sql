SELECT 'employee' AS level, employee_id, employee_name, department, SUM(hours) AS total_worked_hours,
       CAST(SUM(absences) AS BIGINT) AS total_absences, COUNT(*) AS periods
FROM silver GROUP BY employee_id, employee_name, department
UNION ALL
SELECT 'department', NULL, NULL, department, SUM(hours), CAST(SUM(absences) AS BIGINT), COUNT(*)
FROM silver GROUP BY department
UNION ALL
SELECT 'all', NULL, NULL, NULL, SUM(hours), CAST(SUM(absences) AS BIGINT), COUNT(*) FROM silver
