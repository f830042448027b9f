SELECT employee_id, employee_name, department, vacation_start, vacation_end, absences, status,
       vacation_days, hours,
       CASE WHEN employee_id IS NULL THEN 'missing_id'
            WHEN hours IS NULL THEN 'missing_hours'
            ELSE 'negative_hours' END AS reason
FROM periods
WHERE employee_id IS NULL OR hours IS NULL OR hours < 0
