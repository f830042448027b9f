SELECT employee_id,
       CAST(COUNT(DISTINCT employee_name) AS BIGINT) AS name_count,
       CAST(COUNT(DISTINCT department) AS BIGINT) AS department_count,
       COALESCE(list_sort(list_distinct(list(employee_name))), []) AS names,
       COALESCE(list_sort(list_distinct(list(department))), []) AS departments
FROM leave_records WHERE employee_id IS NOT NULL
GROUP BY employee_id
HAVING COUNT(DISTINCT employee_name) >= 2 OR COUNT(DISTINCT department) >= 2
