, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
staff AS (SELECT c.employee_id, lower(regexp_replace(trim(nfc_normalize(c.employee_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS name,
                 lower(regexp_replace(trim(nfc_normalize(d.dept_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS dept
          FROM cur c LEFT JOIN departments d ON d.dept_id = c.dept_id),
rows_ AS (SELECT *, row_number() OVER () AS k, lower(regexp_replace(trim(nfc_normalize(employee_name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS name,
                 lower(regexp_replace(trim(nfc_normalize(department), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS dept
          FROM bronze WHERE employee_id IS NULL),
pairs AS (SELECT r.k, s.employee_id AS id, COALESCE(s.dept = r.dept, FALSE) AS near
          FROM rows_ r JOIN staff s ON s.name = r.name WHERE r.name <> ''),
kept AS (SELECT k, id FROM pairs p WHERE near OR NOT EXISTS (SELECT 1 FROM pairs q WHERE q.k = p.k AND q.near)),
found AS (SELECT k, COUNT(*) AS n, MIN(id) AS id FROM kept GROUP BY k)
SELECT employee_name, department, vacation_start, vacation_end, absences, status, COALESCE(n, 0) AS candidates,
       CASE WHEN n = 1 THEN id END AS matched_employee_id
FROM rows_ r LEFT JOIN found f ON f.k = r.k
