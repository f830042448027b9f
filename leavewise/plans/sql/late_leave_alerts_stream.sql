WITH f AS (
  SELECT employee_id, employee_name, department, vacation_start, vacation_end, absences, status,
         MIN(received_at) AS received_at
  FROM leave_records WHERE vacation_end IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT *, CAST(date_diff('day', vacation_end, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM f WHERE date_diff('day', vacation_end, CAST(received_at AS DATE)) > 30
