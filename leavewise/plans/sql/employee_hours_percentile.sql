, gold AS (SELECT employee_id, employee_name, department, SUM(hours) AS total_worked_hours
           FROM silver GROUP BY ALL)
SELECT employee_id, employee_name, department, total_worked_hours,
       CASE WHEN COUNT(*) OVER () > 1
            THEN (RANK() OVER (ORDER BY total_worked_hours) - 1) / (COUNT(*) OVER () - 1)
            ELSE 0.0 END AS company_percentile,
       CASE WHEN COUNT(*) OVER (PARTITION BY department) > 1
            THEN (RANK() OVER (PARTITION BY department ORDER BY total_worked_hours) - 1)
                 / (COUNT(*) OVER (PARTITION BY department) - 1)
            ELSE 0.0 END AS department_percentile
FROM gold
