, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
days AS (SELECT DISTINCT c.dept_id, s.employee_id, CAST(g AS DATE) AS day
         FROM silver s JOIN cur c ON s.employee_id = c.employee_id,
              generate_series(CAST(s.vacation_start AS TIMESTAMP), CAST(s.vacation_end AS TIMESTAMP), INTERVAL 1 DAY) t(g)
         WHERE s.vacation_end >= s.vacation_start
           AND c.hire_date <= CAST(g AS DATE)
           AND (c.termination_date IS NULL OR c.termination_date > CAST(g AS DATE))),
on_leave AS (SELECT dept_id, day, COUNT(*) AS on_leave FROM days GROUP BY ALL),
heads AS (SELECT o.dept_id, o.day, o.on_leave,
                 (SELECT COUNT(*) FROM cur c WHERE c.dept_id IS NOT DISTINCT FROM o.dept_id AND c.hire_date <= o.day
                    AND (c.termination_date IS NULL OR c.termination_date > o.day)) AS headcount
          FROM on_leave o)
SELECT dept_id, day AS leave_date, headcount, on_leave, on_leave / headcount AS away_share
FROM heads WHERE headcount > 0 AND on_leave >= 0.1 * headcount
