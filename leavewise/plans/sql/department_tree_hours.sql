, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
per_emp AS (SELECT employee_id, COUNT(*) AS p, SUM(hours) AS h FROM silver GROUP BY 1),
own AS (SELECT c.dept_id, SUM(pe.p) AS p, SUM(pe.h) AS h FROM per_emp pe JOIN cur c ON pe.employee_id = c.employee_id
        WHERE c.dept_id IS NOT NULL GROUP BY 1),
closure(node, ancestor) AS (
  SELECT dept_id, parent_dept_id FROM departments WHERE parent_dept_id IS NOT NULL
  UNION ALL
  SELECT c.node, d.parent_dept_id FROM closure c JOIN departments d ON d.dept_id = c.ancestor
  WHERE d.parent_dept_id IS NOT NULL
),
base AS (SELECT d.dept_id, d.dept_name, CAST(COALESCE(o.p, 0) AS BIGINT) AS own_periods, COALESCE(o.h, 0.0) AS own_hours
         FROM departments d LEFT JOIN own o ON o.dept_id = d.dept_id)
SELECT b.dept_id, b.dept_name,
       CAST((SELECT COUNT(*) FROM closure c WHERE c.node = b.dept_id) AS INTEGER) AS depth,
       b.own_periods, b.own_hours,
       b.own_hours + COALESCE((SELECT SUM(b2.own_hours) FROM closure c JOIN base b2 ON b2.dept_id = c.node
                               WHERE c.ancestor = b.dept_id), 0.0) AS subtree_hours
FROM base b
