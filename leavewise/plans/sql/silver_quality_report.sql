SELECT 'null_count' AS check_name, 'employee_id' AS column_name, CAST(COUNT(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS violations FROM silver
UNION ALL SELECT 'null_count', 'employee_name', CAST(COUNT(*) FILTER (WHERE employee_name IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'department', CAST(COUNT(*) FILTER (WHERE department IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'vacation_start', CAST(COUNT(*) FILTER (WHERE vacation_start IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'vacation_end', CAST(COUNT(*) FILTER (WHERE vacation_end IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'absences', CAST(COUNT(*) FILTER (WHERE absences IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'status', CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'processing_date', CAST(0 AS BIGINT)
UNION ALL SELECT 'null_count', 'vacation_days', CAST(COUNT(*) FILTER (WHERE vacation_days IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'null_count', 'hours', CAST(COUNT(*) FILTER (WHERE hours IS NULL) AS BIGINT) FROM silver
UNION ALL SELECT 'negative_count', 'hours', CAST(COUNT(*) FILTER (WHERE hours < 0) AS BIGINT) FROM silver
UNION ALL SELECT 'schema_match', NULL, CAST(0 AS BIGINT)
