SELECT request_id, r.salary AS offered_salary, peer_count, min_salary, max_salary, avg_salary,
       CASE WHEN r.salary < min_salary THEN 'below'
            WHEN r.salary > max_salary THEN 'above'
            WHEN r.salary BETWEEN min_salary AND max_salary THEN 'within' END AS standing
FROM hire_requests r, LATERAL (
    SELECT count(*) AS peer_count, min(e.salary) AS min_salary, max(e.salary) AS max_salary, avg(e.salary) AS avg_salary
    FROM employees e
    WHERE e.dept_id = r.dept_id AND lower(rtrim(e.job_title, ' ')) = lower(rtrim(r.job_title, ' '))
      AND lower(rtrim(e.status, ' ')) = 'active' AND e.salary IS NOT NULL
)
