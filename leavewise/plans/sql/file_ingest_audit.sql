, per_record AS (
  SELECT source_file, COUNT(*) AS copies,
         bool_and(employee_id IS NULL AND employee_name IS NULL AND department IS NULL
                  AND vacation_start IS NULL AND vacation_end IS NULL AND absences IS NULL
                  AND status IS NULL) AS empty
  FROM leave_records
  GROUP BY source_file, employee_id, employee_name, department, vacation_start, vacation_end, absences, status
),
rep AS (SELECT source_file, CAST(SUM(CASE WHEN empty THEN copies ELSE 0 END) AS BIGINT) AS empty_rows,
               CAST(SUM(copies - 1) AS BIGINT) AS repeated_rows
        FROM per_record GROUP BY source_file)
SELECT l.source_file, COUNT(*) AS row_count, ANY_VALUE(r.empty_rows) AS empty_rows,
       ANY_VALUE(r.repeated_rows) AS repeated_rows, COUNT(DISTINCT employee_id) AS employees,
       MIN(vacation_start) AS first_start, MAX(vacation_start) AS last_start, MIN(received_at) AS first_received
FROM leave_records l JOIN rep r ON l.source_file IS NOT DISTINCT FROM r.source_file
GROUP BY l.source_file
