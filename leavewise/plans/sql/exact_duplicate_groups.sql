SELECT employee_id, employee_name, department, vacation_start, vacation_end, absences, status,
       COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM leave_records
GROUP BY employee_id, employee_name, department, vacation_start, vacation_end, absences, status
HAVING COUNT(*) >= 2
