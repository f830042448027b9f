WITH d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
o AS (SELECT *, ROW_NUMBER() OVER w AS rn, LEAD(updated_at) OVER w AS nxt
      FROM d WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at, dept_id NULLS LAST, manager_id NULLS LAST,
                          status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST, termination_date NULLS LAST))
SELECT employee_id, CAST(rn AS INTEGER) AS version, employee_name, dept_id, manager_id, hire_date, termination_date,
       status, updated_at AS valid_from, nxt AS valid_to,
       rn = COUNT(*) OVER (PARTITION BY employee_id) AS is_current
FROM o
