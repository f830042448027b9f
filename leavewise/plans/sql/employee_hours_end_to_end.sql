SELECT employee_id, employee_name, department,
       SUM(hours) AS total_worked_hours, CAST(SUM(absences) AS BIGINT) AS total_absences,
       AVG(hours) AS avg_hours_per_period, MAX(hours) AS max_hours_in_period,
       MIN(hours) AS min_hours_in_period
FROM silver
GROUP BY employee_id, employee_name, department
ORDER BY total_worked_hours DESC
