WITH moments(delivery) AS (VALUES (0), (1), (2)),
latest AS (
    SELECT * FROM moments JOIN employee_changes ON if(published_at < '2025-04-01', 1, 2) <= delivery
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY delivery, emp_id ORDER BY change_id DESC) = 1
), states AS (
    SELECT delivery, emp_id, dept_id, salary, lower(rtrim(status, ' ')) AS status
    FROM (SELECT * FROM moments, employees) ANTI JOIN latest USING (delivery, emp_id)
    UNION ALL
    SELECT delivery, emp_id, new_dept_id, new_salary, lower(rtrim(new_status, ' ')) FROM latest WHERE op <> 'DELETE'
), lines AS (
    SELECT a.delivery, a.dept_id, true AS stays, a.salary, a.status,
           CASE WHEN b.emp_id IS NULL THEN 'INSERT'
                WHEN a.salary IS DISTINCT FROM b.salary OR a.status IS DISTINCT FROM b.status THEN 'UPDATE' END AS kind
    FROM states a LEFT JOIN states b ON b.emp_id = a.emp_id AND b.delivery = a.delivery - 1
    UNION ALL
    SELECT b.delivery + 1, b.dept_id, false, NULL, NULL, if(a.emp_id IS NULL, 'DELETE', NULL)
    FROM states b LEFT JOIN states a ON b.emp_id = a.emp_id AND b.delivery = a.delivery - 1
)
SELECT delivery, dept_id,
       count(*) FILTER (kind = 'INSERT') AS audit_inserts,
       count(*) FILTER (kind = 'UPDATE') AS audit_updates,
       count(*) FILTER (kind = 'DELETE') AS audit_deletes,
       count(*) FILTER (stays) AS headcount,
       sum(salary)::DECIMAL(20, 2) AS total_salary,
       count(*) FILTER (status = 'active') AS active_count
FROM lines WHERE delivery IN (1, 2) GROUP BY ALL
