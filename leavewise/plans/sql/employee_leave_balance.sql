, taken AS (SELECT CAST(employee_id AS BIGINT) AS employee_id, CAST(year(vacation_start) AS INTEGER) AS year,
                 SUM(vacation_days - absences) AS days
          FROM silver GROUP BY ALL)
SELECT COALESCE(e.employee_id, t.employee_id) AS employee_id, COALESCE(e.year, t.year) AS year, e.granted_days,
       CAST(COALESCE(t.days, 0) AS BIGINT) AS taken_days,
       CAST(e.granted_days - COALESCE(t.days, 0) AS BIGINT) AS remaining_days
FROM leave_entitlements e FULL JOIN taken t ON t.employee_id = e.employee_id AND t.year = e.year
