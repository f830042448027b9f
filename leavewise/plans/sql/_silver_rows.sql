-- Shared prelude: bronze, derived periods and silver rows of leave_records.
WITH RECURSIVE bronze AS (
  SELECT DISTINCT CAST(employee_id AS INTEGER) AS employee_id, employee_name, department,
         vacation_start, vacation_end, COALESCE(absences, 0) AS absences, status
  FROM leave_records
  WHERE employee_id IS NOT NULL OR employee_name IS NOT NULL OR department IS NOT NULL
     OR vacation_start IS NOT NULL OR vacation_end IS NOT NULL OR absences IS NOT NULL
     OR status IS NOT NULL
),
periods AS (
  SELECT *, CAST(date_diff('day', vacation_start, vacation_end) + 1 AS INTEGER) AS vacation_days,
         CAST((date_diff('day', vacation_start, vacation_end) + 1 - absences) * 8 AS DOUBLE) AS hours
  FROM bronze
),
silver AS (
  SELECT * FROM periods WHERE employee_id IS NOT NULL AND hours IS NOT NULL AND hours >= 0
)
