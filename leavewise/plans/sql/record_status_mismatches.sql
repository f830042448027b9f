, cur_d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
cur_l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY dept_id NULLS LAST, manager_id NULLS LAST,
                                status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST,
                                termination_date NULLS LAST) AS rn
      FROM cur_d WHERE (employee_id, updated_at) IN (SELECT employee_id, MAX(updated_at) FROM cur_d GROUP BY employee_id)),
cur AS (SELECT * EXCLUDE (rn) FROM cur_l WHERE rn = 1),
sent AS (SELECT employee_id, lower(trim(status)) AS sent_status, COUNT(*) AS n FROM silver GROUP BY ALL)
SELECT s.employee_id, c.status AS registry_status,
       CAST(SUM(CASE WHEN s.sent_status IS DISTINCT FROM c.status THEN s.n ELSE 0 END) AS BIGINT) AS mismatched_periods,
       CAST(SUM(CASE WHEN s.sent_status IS DISTINCT FROM c.status THEN 0 ELSE s.n END) AS BIGINT) AS matching_periods
FROM sent s JOIN cur c ON s.employee_id = c.employee_id
GROUP BY s.employee_id, c.status
HAVING SUM(CASE WHEN s.sent_status IS DISTINCT FROM c.status THEN s.n ELSE 0 END) > 0
