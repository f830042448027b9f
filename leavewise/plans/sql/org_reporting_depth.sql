WITH RECURSIVE cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
links AS (SELECT c.employee_id AS node, m.employee_id AS parent FROM cur c LEFT JOIN cur m ON c.manager_id = m.employee_id),
walk(start, node, steps, path) AS (
  SELECT node, node, 0, [node] FROM links
  UNION ALL
  SELECT w.start, l.parent, w.steps + 1, list_append(w.path, l.parent)
  FROM walk w JOIN links l ON l.node = w.node
  WHERE l.parent IS NOT NULL AND NOT list_contains(w.path, l.parent)
),
ends AS (SELECT w.start, w.node, w.steps, l.parent IS NOT NULL AS cyc
         FROM walk w JOIN links l ON l.node = w.node
         WHERE l.parent IS NULL OR list_contains(w.path, l.parent))
SELECT c.employee_id, c.manager_id, CASE WHEN e.cyc THEN NULL ELSE CAST(e.steps AS INTEGER) END AS depth,
       CASE WHEN e.cyc THEN NULL ELSE e.node END AS top_manager_id, e.cyc AS in_cycle
FROM cur c JOIN ends e ON c.employee_id = e.start
