WITH clean AS (
  SELECT CAST(employee_id AS INTEGER) AS employee_id, employee_name, department, vacation_start, vacation_end,
         COALESCE(absences, 0) AS absences, status, received_at
  FROM leave_records
  WHERE employee_id IS NOT NULL OR employee_name IS NOT NULL OR department IS NOT NULL
     OR vacation_start IS NOT NULL OR vacation_end IS NOT NULL OR absences IS NOT NULL OR status IS NOT NULL
),
a AS (SELECT DISTINCT * EXCLUDE (received_at) FROM clean WHERE received_at <= TIMESTAMP '2024-12-31 23:59:59'),
b AS (SELECT DISTINCT * EXCLUDE (received_at) FROM clean WHERE received_at <= TIMESTAMP '2025-06-30 23:59:59')
SELECT 'added' AS change, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
