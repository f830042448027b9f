, gold AS (SELECT employee_id, employee_name, department, SUM(hours) AS total_worked_hours
           FROM silver GROUP BY ALL),
ranked AS (SELECT department, employee_id, employee_name, total_worked_hours,
                  CAST(RANK() OVER (PARTITION BY department ORDER BY total_worked_hours DESC) AS INTEGER) AS hours_rank
           FROM gold)
SELECT * FROM ranked WHERE hours_rank <= 10
