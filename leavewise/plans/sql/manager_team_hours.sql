, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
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
reports AS (SELECT DISTINCT start AS r, node AS m FROM walk WHERE steps >= 1),
direct AS (SELECT manager_id AS m, COUNT(*) AS direct_reports FROM cur WHERE manager_id IS NOT NULL GROUP BY 1),
per_emp AS (SELECT employee_id, COUNT(*) AS p, SUM(hours) AS h FROM silver GROUP BY 1),
team AS (SELECT rp.m, COUNT(*) AS all_reports, COALESCE(SUM(pe.p), 0) AS p, COALESCE(SUM(pe.h), 0.0) AS h
         FROM reports rp LEFT JOIN per_emp pe ON rp.r = pe.employee_id GROUP BY rp.m)
SELECT c.employee_id AS manager_id, d.direct_reports, CAST(COALESCE(t.all_reports, 0) AS BIGINT) AS all_reports,
       CAST(COALESCE(t.p, 0) AS BIGINT) AS team_periods, COALESCE(t.h, 0.0) AS team_hours
FROM cur c JOIN direct d ON c.employee_id = d.m LEFT JOIN team t ON t.m = c.employee_id
