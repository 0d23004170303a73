WITH relationships(relationship) AS (
    VALUES ('employee_detail'), ('employee_department'), ('manager_employee'), ('employee_project'),
           ('customer_order')
),
pairs(relationship, one, other) AS (
    SELECT 'employee_detail', emp_id, detail_id FROM employee_details
    UNION SELECT 'employee_department', emp_id, dept_id FROM employees
    UNION SELECT 'manager_employee', manager_id, emp_id FROM employees
    UNION SELECT 'employee_project', emp_id, project_id FROM emp_projects
    UNION SELECT 'customer_order', customer_id, order_id FROM customer_orders
),
counted AS (
    SELECT relationship, count(*) OVER (PARTITION BY relationship, one) AS rights,
           count(*) OVER (PARTITION BY relationship, other) AS lefts
    FROM pairs
    WHERE one IS NOT NULL AND other IS NOT NULL
)
SELECT relationship, count(rights) AS pair_count, coalesce(max(rights), 0) AS max_right_per_left,
       coalesce(max(lefts), 0) AS max_left_per_right,
       CASE WHEN max(rights) > 1 AND max(lefts) > 1 THEN 'M:N'
            WHEN max(rights) > 1 THEN '1:N'
            WHEN max(lefts) > 1 THEN 'N:1'
            ELSE '1:1' END AS cardinality
FROM relationships LEFT JOIN counted USING (relationship)
GROUP BY relationship
