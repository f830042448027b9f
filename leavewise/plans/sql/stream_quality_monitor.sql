WITH r AS (
  SELECT CAST(received_at AS DATE) AS received_date,
         CASE WHEN employee_id IS NULL AND employee_name IS NULL AND department IS NULL AND vacation_start IS NULL
                   AND vacation_end IS NULL AND absences IS NULL AND status IS NULL THEN 'empty'
              WHEN employee_id IS NULL THEN 'missing_id'
              WHEN vacation_start IS NULL OR vacation_end IS NULL THEN 'missing_dates'
              WHEN date_diff('day', vacation_start, vacation_end) + 1 - COALESCE(absences, 0) < 0 THEN 'negative_hours'
         END AS rule
  FROM leave_records
)
SELECT received_date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE rule = 'empty') AS empty_rows,
       COUNT(*) FILTER (WHERE rule = 'missing_id') AS missing_id,
       COUNT(*) FILTER (WHERE rule = 'missing_dates') AS missing_dates,
       COUNT(*) FILTER (WHERE rule = 'negative_hours') AS negative_hours
FROM r GROUP BY received_date
