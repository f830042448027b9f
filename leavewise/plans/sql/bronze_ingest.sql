SELECT employee_id, employee_name, department, vacation_start, vacation_end, absences, status,
       '20250101' AS processing_date
FROM bronze
