SELECT lower(rtrim(email, ' ')) AS email, count(*) AS occurrences, min(emp_id) AS first_emp_id
FROM employees
GROUP BY 1
HAVING occurrences > 1
