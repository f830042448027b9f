SELECT department, COUNT(*) AS periods, COUNT(DISTINCT employee_id) AS employees,
       SUM(hours) AS total_hours, CAST(SUM(absences) AS BIGINT) AS total_absences, AVG(hours) AS avg_hours
FROM silver GROUP BY department
