SELECT department, CAST(SUM(vacation_days) AS BIGINT) AS total_days, CAST(SUM(absences) AS BIGINT) AS total_absences,
       CASE WHEN SUM(vacation_days) > 0 THEN SUM(absences) / SUM(vacation_days) END AS absence_ratio
FROM silver GROUP BY department
