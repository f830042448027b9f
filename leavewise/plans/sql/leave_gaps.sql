SELECT s.employee_id, s.employee_name, s.department, s.vacation_start, s.vacation_end, s.absences, s.status,
       p.previous_end, CAST(date_diff('day', p.previous_end, s.vacation_start) - 1 AS INTEGER) AS gap_days
FROM silver s LEFT JOIN LATERAL (
  SELECT MAX_BY(t.vacation_end, (t.vacation_start, t.vacation_end)) AS previous_end
  FROM silver t WHERE t.employee_id = s.employee_id
    AND (t.vacation_start < s.vacation_start OR (t.vacation_start = s.vacation_start AND t.vacation_end < s.vacation_end))
) p ON TRUE
