SELECT CAST(received_at AS DATE) AS received_date, department, COUNT(*) AS row_count,
       COUNT(DISTINCT employee_id) AS employees
FROM leave_records GROUP BY ALL
