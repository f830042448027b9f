, raw AS (
  SELECT CAST(employee_id AS INTEGER) AS employee_id, employee_name, department, vacation_start,
         vacation_end, absences, status,
         employee_id IS NULL AND employee_name IS NULL AND department IS NULL
           AND vacation_start IS NULL AND vacation_end IS NULL AND absences IS NULL
           AND status IS NULL AS empty
  FROM leave_records
),
groups AS (
  SELECT employee_id, employee_name, department, vacation_start, vacation_end,
         COALESCE(absences, 0) AS absences, status, COUNT(*) AS copies
  FROM raw WHERE NOT empty
  GROUP BY ALL
),
judged AS (
  SELECT copies,
         CASE WHEN employee_id IS NULL THEN 'missing_id'
              WHEN vacation_start IS NULL OR vacation_end IS NULL THEN 'missing_hours'
              WHEN (date_diff('day', vacation_start, vacation_end) + 1 - absences) < 0 THEN 'negative_hours'
              ELSE 'kept' END AS reason
  FROM groups
),
counts AS (
  SELECT 'all_null' AS reason, COUNT(*) AS n FROM raw WHERE empty
  UNION ALL SELECT 'duplicate', SUM(copies - 1) FROM judged
  UNION ALL SELECT reason, COUNT(*) FROM judged GROUP BY reason
),
reasons(reason) AS (VALUES ('all_null'), ('duplicate'), ('missing_id'), ('missing_hours'),
                            ('negative_hours'), ('kept'))
SELECT r.reason, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS row_count
FROM reasons r LEFT JOIN counts c ON r.reason = c.reason
GROUP BY r.reason
