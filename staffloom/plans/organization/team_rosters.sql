SELECT emp_id, first_name, dept_id, dept_name, manager_id,
       row_number() OVER (team ORDER BY emp_id) AS seat_no,
       count(*) OVER team AS team_size,
       row_number() OVER (team ORDER BY emp_id DESC) - 1 AS later_teammates
FROM employees JOIN departments USING (dept_id)
WHERE manager_id IS NOT NULL
WINDOW team AS (PARTITION BY dept_id, manager_id)
QUALIFY team_size > 1
