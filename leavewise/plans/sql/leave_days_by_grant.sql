, leave_day AS (SELECT CAST(employee_id AS BIGINT) AS employee_id, vacation_start, SUM(vacation_days - absences) AS taken
              FROM silver GROUP BY ALL HAVING taken > 0),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY vacation_start) AS i,
                    COALESCE((SELECT SUM(granted_days) FROM leave_entitlements g
                              WHERE g.employee_id = leave_day.employee_id AND g.year <= year(vacation_start) AND granted_days > 0), 0) AS granted
             FROM leave_day),
-- One leave after the other: used counts the granted days gone before and after it.
used AS (SELECT employee_id, vacation_start, i, taken, 0::HUGEINT AS before, LEAST(taken, granted) AS after FROM numbered WHERE i = 1
         UNION ALL
         SELECT n.employee_id, n.vacation_start, n.i, n.taken, u.after, LEAST(u.after + n.taken, n.granted)
         FROM used u JOIN numbered n ON n.employee_id = u.employee_id AND n.i = u.i + 1),
-- Every granted day by its place, oldest first, and the day of leave that takes it.
grant_end AS (SELECT employee_id, year, granted_days, SUM(granted_days) OVER (PARTITION BY employee_id ORDER BY year) AS last
              FROM leave_entitlements WHERE granted_days > 0),
grant_day AS (SELECT employee_id, year, last, last - granted_days + k AS place
              FROM grant_end, LATERAL (SELECT unnest(range(1, granted_days + 1)) AS k)),
covered AS (SELECT u.employee_id, u.vacation_start, g.year AS grant_year, COUNT(*) AS days, MAX(g.last) - MAX(g.place) AS days_left
            FROM used u JOIN grant_day g ON g.employee_id = u.employee_id AND g.place > u.before AND g.place <= u.after GROUP BY ALL)
SELECT employee_id, vacation_start, CAST(grant_year AS INTEGER) AS grant_year, days, CAST(days_left AS BIGINT) AS days_left FROM covered
UNION ALL
SELECT employee_id, vacation_start, NULL, CAST(taken - (after - before) AS BIGINT), NULL FROM used WHERE taken > after - before
