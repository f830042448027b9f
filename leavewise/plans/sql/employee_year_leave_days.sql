, y AS (SELECT s.employee_id, yr,
               date_diff('day', greatest(s.vacation_start, make_date(yr, 1, 1)),
                         least(s.vacation_end, make_date(yr, 12, 31))) + 1 AS days
        FROM silver s, range(year(s.vacation_start), year(s.vacation_end) + 1) t(yr)
        WHERE s.vacation_end >= s.vacation_start)
SELECT employee_id, CAST(yr AS INTEGER) AS year, COUNT(*) AS periods, CAST(SUM(days) AS BIGINT) AS leave_days
FROM y GROUP BY ALL
