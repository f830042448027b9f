SELECT 'employee_id' AS column_name, CAST(COUNT(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_count FROM leave_records
UNION ALL SELECT 'employee_name', CAST(COUNT(*) FILTER (WHERE employee_name IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'department', CAST(COUNT(*) FILTER (WHERE department IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'vacation_start', CAST(COUNT(*) FILTER (WHERE vacation_start IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'vacation_end', CAST(COUNT(*) FILTER (WHERE vacation_end IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'absences', CAST(COUNT(*) FILTER (WHERE absences IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'status', CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'received_at', CAST(COUNT(*) FILTER (WHERE received_at IS NULL) AS BIGINT) FROM leave_records
UNION ALL SELECT 'source_file', CAST(COUNT(*) FILTER (WHERE source_file IS NULL) AS BIGINT) FROM leave_records
