SELECT employee_id, COUNT(*) AS record_count, MIN(vacation_start) AS first_start, MAX(vacation_start) AS last_start
FROM leave_records
WHERE employee_id IS NOT NULL
  AND employee_id NOT IN (SELECT employee_id FROM employee_registry WHERE employee_id IS NOT NULL)
GROUP BY employee_id
