SELECT emp_id, grade, first_name, salary, label
FROM employees JOIN salary_grades ON salary BETWEEN min_salary AND max_salary
