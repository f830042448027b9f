, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1)
SELECT employee_id, employee_name, dept_id, hire_date FROM cur
WHERE status = 'ativo' AND hire_date <= DATE '2024-01-01'
  AND (termination_date IS NULL OR termination_date > DATE '2024-12-31')
  AND employee_id NOT IN (SELECT employee_id FROM silver WHERE vacation_end >= vacation_start
                          AND vacation_start <= DATE '2024-12-31' AND vacation_end >= DATE '2024-01-01')
