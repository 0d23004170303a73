WITH cells AS (SELECT dept_id, dept_name, unnest((SELECT list(grade) FROM salary_grades)) AS grade
               FROM departments)
SELECT c.dept_id, c.grade, c.dept_name, g.label, count(e.emp_id) AS headcount
FROM cells c
JOIN salary_grades g USING (grade)
LEFT JOIN employees e
       ON e.dept_id = c.dept_id
      AND e.salary BETWEEN g.min_salary AND g.max_salary
      AND lower(rtrim(e.status, ' ')) = 'active'
GROUP BY ALL
