, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
team AS (SELECT employee_id, manager_id FROM cur WHERE manager_id IS NOT NULL),
size AS (SELECT manager_id, COUNT(*) AS team_size FROM team GROUP BY 1 HAVING COUNT(*) >= 2),
days AS (SELECT DISTINCT t.manager_id, s.employee_id, CAST(d AS DATE) AS day
         FROM silver s JOIN team t ON s.employee_id = t.employee_id,
              generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) g(d)
         WHERE s.vacation_end >= s.vacation_start),
per_day AS (SELECT manager_id, day, COUNT(*) AS on_leave FROM days GROUP BY ALL)
SELECT p.manager_id, p.day AS leave_date, z.team_size, p.on_leave, p.on_leave / z.team_size AS away_share
FROM per_day p JOIN size z ON p.manager_id = z.manager_id
WHERE p.on_leave >= 0.5 * z.team_size
