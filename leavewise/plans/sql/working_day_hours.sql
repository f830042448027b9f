, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
keyed AS (SELECT s.*, c.dept_id, row_number() OVER () AS k FROM silver s LEFT JOIN cur c ON c.employee_id = s.employee_id),
days AS (SELECT k, dept_id, CAST(UNNEST(generate_series(vacation_start, vacation_end, INTERVAL 1 DAY)) AS DATE) AS day FROM keyed),
working AS (SELECT k, COUNT(*) AS n FROM days d
            WHERE isodow(day) < 6 AND NOT EXISTS (
              SELECT 1 FROM public_holidays h WHERE h.holiday_date = d.day AND (h.dept_id IS NULL OR h.dept_id = d.dept_id))
            GROUP BY k)
SELECT s.employee_id, employee_name, department, vacation_start, vacation_end, absences, status, vacation_days, hours,
       CAST(COALESCE(w.n, 0) AS INTEGER) AS working_days,
       CAST((COALESCE(w.n, 0) - absences) * 8 AS DOUBLE) AS working_hours
FROM keyed s LEFT JOIN working w ON w.k = s.k
