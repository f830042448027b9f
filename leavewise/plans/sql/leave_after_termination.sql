, term AS (SELECT employee_id, MAX(termination_date) AS termination_date
           FROM employee_registry WHERE termination_date IS NOT NULL GROUP BY employee_id)
SELECT s.employee_id, s.employee_name, s.department, s.vacation_start, s.vacation_end, s.absences, s.status,
       t.termination_date, CAST(date_diff('day', t.termination_date, s.vacation_start) AS INTEGER) AS days_after
FROM silver s JOIN term t ON s.employee_id = t.employee_id
WHERE s.vacation_start > t.termination_date
