, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
away AS (SELECT DISTINCT CAST(employee_id AS BIGINT) AS id, CAST(d AS DATE) AS day
         FROM silver, generate_series(CAST(vacation_start AS TIMESTAMP), CAST(vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
lead_day AS (SELECT c.employee_id AS lead, a.day, c.manager_id AS above FROM cur c JOIN away a ON a.id = c.employee_id
             WHERE EXISTS (SELECT 1 FROM cur r WHERE r.manager_id = c.employee_id AND r.employee_id <> c.employee_id)),
-- Up the chain, one superior after the other, until one is present.
climb AS (
  SELECT l.lead, l.day, c.employee_id AS node, c.manager_id AS above, [l.lead, c.employee_id] AS path,
         COALESCE(c.hire_date <= l.day AND (c.termination_date IS NULL OR c.termination_date > l.day), FALSE) AND a.id IS NULL AS present
  FROM lead_day l JOIN cur c ON c.employee_id = l.above AND c.employee_id <> l.lead
       LEFT JOIN away a ON a.id = c.employee_id AND a.day = l.day
  UNION ALL
  SELECT l.lead, l.day, c.employee_id, c.manager_id, list_append(l.path, c.employee_id),
         COALESCE(c.hire_date <= l.day AND (c.termination_date IS NULL OR c.termination_date > l.day), FALSE) AND a.id IS NULL
  FROM climb l JOIN cur c ON c.employee_id = l.above LEFT JOIN away a ON a.id = c.employee_id AND a.day = l.day
  WHERE NOT l.present AND NOT list_contains(l.path, c.employee_id)),
found AS (SELECT l.lead, l.day, c.node FROM lead_day l LEFT JOIN climb c ON c.lead = l.lead AND c.day = l.day AND c.present),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY lead, node ORDER BY day) AS INTEGER) AS run FROM found)
SELECT lead AS manager_id, MIN(day) AS first_day, MAX(day) AS last_day, node AS stand_in_id FROM runs GROUP BY lead, node, run
