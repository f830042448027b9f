SELECT CAST(employee_id AS INTEGER) AS employee_id, employee_name, department, vacation_start, vacation_end,
       COALESCE(absences, 0) AS absences, status, MIN(received_at) AS first_received
FROM leave_records
WHERE employee_id IS NOT NULL OR employee_name IS NOT NULL OR department IS NOT NULL
   OR vacation_start IS NOT NULL OR vacation_end IS NOT NULL OR absences IS NOT NULL OR status IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
