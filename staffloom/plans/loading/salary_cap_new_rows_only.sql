SELECT 'stored' AS origin, emp_id AS row_id, salary, if(salary >= 200000, 'tolerated', 'kept') AS outcome
FROM employees
UNION ALL
SELECT 'incoming', request_id, salary, if(salary >= 200000, 'refused', 'accepted') FROM hire_requests
