SELECT d.dept_id, d.dept_name, count(p.project_id) AS project_count,
       coalesce(sum(p.budget), 0)::DECIMAL(25, 2) AS total_budget
FROM departments d LEFT JOIN projects p USING (dept_id)
GROUP BY ALL
