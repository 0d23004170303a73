SELECT emp_id, hire_date, salary,
       (SELECT count(*) FROM employees o WHERE o.hire_date > e.hire_date AND o.salary > e.salary) AS later_better_paid
FROM employees e
