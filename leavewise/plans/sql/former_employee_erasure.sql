, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
staff AS (SELECT employee_id, lower(regexp_replace(trim(nfc_normalize(employee_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS name,
                 COALESCE(termination_date <= DATE '2024-12-31', FALSE) AS gone FROM cur),
gone_names AS (SELECT name FROM staff WHERE name <> '' GROUP BY name HAVING bool_and(gone))
SELECT * FROM bronze
WHERE CASE WHEN employee_id IS NOT NULL THEN employee_id NOT IN (SELECT employee_id FROM staff WHERE gone AND employee_id IS NOT NULL)
           ELSE COALESCE(lower(regexp_replace(trim(nfc_normalize(employee_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')), '') NOT IN (SELECT name FROM gone_names) END
