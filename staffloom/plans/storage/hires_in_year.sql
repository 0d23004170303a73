SELECT * FROM employees WHERE date_part('year', hire_date) = 2022
