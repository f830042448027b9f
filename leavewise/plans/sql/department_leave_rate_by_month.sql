, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
v AS (SELECT * FROM silver WHERE vacation_end >= vacation_start),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(
             (SELECT CAST(date_trunc('month', MIN(vacation_start)) AS TIMESTAMP) FROM v),
             (SELECT CAST(date_trunc('month', MAX(vacation_end)) AS TIMESTAMP) FROM v), INTERVAL 1 MONTH) g(m)),
staff AS (SELECT c.dept_id, c.employee_id, m.month FROM cur c, months m
          WHERE c.hire_date <= m.month AND (c.termination_date IS NULL OR c.termination_date > m.month)),
leave AS (SELECT DISTINCT v.employee_id, m.month FROM v JOIN months m
          ON v.vacation_start <= last_day(m.month) AND v.vacation_end >= m.month)
SELECT s.dept_id, s.month, COUNT(*) AS headcount, COUNT(l.employee_id) AS on_leave,
       COUNT(l.employee_id) / COUNT(*) AS leave_rate
FROM staff s LEFT JOIN leave l ON l.employee_id = s.employee_id AND l.month = s.month
GROUP BY s.dept_id, s.month
