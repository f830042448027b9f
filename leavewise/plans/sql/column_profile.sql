SELECT 'employee_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(employee_id) AS null_count, COUNT(DISTINCT employee_id) AS distinct_count, CAST(MIN(employee_id) AS VARCHAR) AS min_value, CAST(MAX(employee_id) AS VARCHAR) AS max_value FROM leave_records
UNION ALL SELECT 'employee_name', COUNT(*), COUNT(*) - COUNT(employee_name), COUNT(DISTINCT employee_name), MIN(employee_name), MAX(employee_name) FROM leave_records
UNION ALL SELECT 'department', COUNT(*), COUNT(*) - COUNT(department), COUNT(DISTINCT department), MIN(department), MAX(department) FROM leave_records
UNION ALL SELECT 'vacation_start', COUNT(*), COUNT(*) - COUNT(vacation_start), COUNT(DISTINCT vacation_start), strftime(MIN(vacation_start), '%Y-%m-%d'), strftime(MAX(vacation_start), '%Y-%m-%d') FROM leave_records
UNION ALL SELECT 'vacation_end', COUNT(*), COUNT(*) - COUNT(vacation_end), COUNT(DISTINCT vacation_end), strftime(MIN(vacation_end), '%Y-%m-%d'), strftime(MAX(vacation_end), '%Y-%m-%d') FROM leave_records
UNION ALL SELECT 'absences', COUNT(*), COUNT(*) - COUNT(absences), COUNT(DISTINCT absences), CAST(MIN(absences) AS VARCHAR), CAST(MAX(absences) AS VARCHAR) FROM leave_records
UNION ALL SELECT 'status', COUNT(*), COUNT(*) - COUNT(status), COUNT(DISTINCT status), MIN(status), MAX(status) FROM leave_records
UNION ALL SELECT 'received_at', COUNT(*), COUNT(*) - COUNT(received_at), COUNT(DISTINCT received_at), strftime(MIN(received_at), '%Y-%m-%d %H:%M:%S'), strftime(MAX(received_at), '%Y-%m-%d %H:%M:%S') FROM leave_records
UNION ALL SELECT 'source_file', COUNT(*), COUNT(*) - COUNT(source_file), COUNT(DISTINCT source_file), MIN(source_file), MAX(source_file) FROM leave_records
