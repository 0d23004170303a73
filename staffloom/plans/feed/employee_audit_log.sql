SELECT row_number() OVER (ORDER BY change_id) AS audit_id, change_id, op AS action, emp_id,
       if(op = 'INSERT', NULL, c.old_salary) AS old_salary, if(op = 'DELETE', NULL, c.new_salary) AS new_salary,
       if(op = 'INSERT', NULL, c.old_status) AS old_status, if(op = 'DELETE', NULL, c.new_status) AS new_status,
       changed_at, changed_by
FROM (SELECT DISTINCT * FROM employee_changes) c
WHERE op IN ('INSERT', 'DELETE')
   OR op = 'UPDATE' AND (c.old_salary IS DISTINCT FROM c.new_salary
                         OR lower(rtrim(c.old_status, ' ')) IS DISTINCT FROM lower(rtrim(c.new_status, ' ')))
