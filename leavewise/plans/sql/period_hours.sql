SELECT employee_id, employee_name, department, vacation_start, vacation_end, absences, status,
       vacation_days, hours
FROM periods
