, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
within(node, ancestor) AS (
  SELECT dept_id, dept_id FROM departments
  UNION ALL
  SELECT w.node, d.parent_dept_id FROM within w JOIN departments d ON d.dept_id = w.ancestor
  WHERE d.parent_dept_id IS NOT NULL
),
used AS (SELECT w.ancestor AS dept_id, year(s.vacation_start) AS year, SUM(s.hours) AS hours
         FROM silver s JOIN cur c ON c.employee_id = s.employee_id JOIN within w ON w.node = c.dept_id GROUP BY ALL),
budget AS (SELECT d.dept_id, b.year, SUM(b.planned_hours) AS hours
           FROM departments d JOIN leave_budget_lines b ON b.cost_center IN (
             SELECT n.cost_center FROM within w JOIN departments n ON n.dept_id = w.node WHERE w.ancestor = d.dept_id)
           GROUP BY ALL),
both_keys AS (SELECT dept_id, year FROM used UNION SELECT dept_id, year FROM budget)
SELECT k.dept_id, CAST(k.year AS INTEGER) AS year, d.dept_name, COALESCE(u.hours, 0.0) AS leave_hours,
       CAST(b.hours AS BIGINT) AS budget_hours, COALESCE(u.hours, 0.0) > b.hours AS over_budget
FROM both_keys k JOIN departments d ON d.dept_id = k.dept_id
LEFT JOIN used u ON u.dept_id = k.dept_id AND u.year = k.year
LEFT JOIN budget b ON b.dept_id = k.dept_id AND b.year = k.year
