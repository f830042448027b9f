, k AS (SELECT employee_id,
               lower(regexp_replace(trim(nfc_normalize(employee_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS employee_name,
               lower(regexp_replace(trim(nfc_normalize(department), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS department,
               hours, absences
        FROM silver)
SELECT employee_id, employee_name, department, SUM(hours) AS total_worked_hours,
       CAST(SUM(absences) AS BIGINT) AS total_absences, AVG(hours) AS avg_hours_per_period,
       MAX(hours) AS max_hours_in_period, MIN(hours) AS min_hours_in_period
FROM k GROUP BY ALL
