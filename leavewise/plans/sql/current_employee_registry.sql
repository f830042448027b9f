WITH d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
l AS (SELECT *, COUNT(*) OVER (PARTITION BY employee_id) AS n,
             ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM d GROUP BY employee_id))
SELECT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at,
       n > 1 AS ambiguous
FROM l WHERE rn = 1
