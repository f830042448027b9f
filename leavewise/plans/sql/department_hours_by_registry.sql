, d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
        FROM employee_registry),
h AS (SELECT employee_id, dept_id, updated_at AS valid_from,
             LEAD(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at, dept_id NULLS LAST,
                 manager_id NULLS LAST, status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                 termination_date NULLS LAST) AS valid_to
      FROM d),
a AS (SELECT s.hours, h.dept_id FROM silver s LEFT JOIN h ON s.employee_id = h.employee_id
        AND h.valid_from <= CAST(s.vacation_start AS TIMESTAMP)
        AND (h.valid_to IS NULL OR CAST(s.vacation_start AS TIMESTAMP) < h.valid_to))
SELECT a.dept_id, ANY_VALUE(dp.dept_name) AS dept_name, COUNT(*) AS periods, SUM(a.hours) AS total_hours
FROM a LEFT JOIN departments dp ON a.dept_id = dp.dept_id
GROUP BY a.dept_id
