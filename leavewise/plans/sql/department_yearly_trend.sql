, g AS (SELECT department, CAST(year(vacation_start) AS INTEGER) AS year, SUM(hours) AS total_hours
        FROM silver GROUP BY ALL)
SELECT a.department, a.year, a.total_hours, b.total_hours AS previous_hours,
       CASE WHEN b.total_hours IS NOT NULL AND b.total_hours <> 0
            THEN (a.total_hours - b.total_hours) / b.total_hours END AS change_ratio
FROM g a LEFT JOIN g b ON a.department IS NOT DISTINCT FROM b.department AND b.year = a.year - 1
