SELECT department, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
       COUNT(*) AS late_rows,
       CAST(MAX(date_diff('day', vacation_end, CAST(received_at AS DATE))) AS INTEGER) AS max_days_late
FROM leave_records
WHERE vacation_end IS NOT NULL AND date_diff('day', vacation_end, CAST(received_at AS DATE)) > 30
GROUP BY ALL
