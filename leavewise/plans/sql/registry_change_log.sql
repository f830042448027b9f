WITH d AS (SELECT DISTINCT employee_id, employee_name, dept_id, manager_id, hire_date, termination_date, status, updated_at
           FROM employee_registry),
o AS (SELECT *, ROW_NUMBER() OVER w AS rn,
             LAG(employee_name) OVER w AS p_name, LAG(dept_id) OVER w AS p_dept, LAG(manager_id) OVER w AS p_mgr,
             LAG(hire_date) OVER w AS p_hire, LAG(termination_date) OVER w AS p_term, LAG(status) OVER w AS p_status
      FROM d WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at, dept_id NULLS LAST, manager_id NULLS LAST,
                          status NULLS LAST, employee_name NULLS LAST, hire_date NULLS LAST, termination_date NULLS LAST))
SELECT employee_id, CAST(rn AS INTEGER) AS version, updated_at,
       list_filter([
         CASE WHEN employee_name IS DISTINCT FROM p_name THEN 'employee_name' END,
         CASE WHEN dept_id IS DISTINCT FROM p_dept THEN 'dept_id' END,
         CASE WHEN manager_id IS DISTINCT FROM p_mgr THEN 'manager_id' END,
         CASE WHEN hire_date IS DISTINCT FROM p_hire THEN 'hire_date' END,
         CASE WHEN termination_date IS DISTINCT FROM p_term THEN 'termination_date' END,
         CASE WHEN status IS DISTINCT FROM p_status THEN 'status' END], lambda x: x IS NOT NULL) AS changed_fields
FROM o WHERE rn > 1
