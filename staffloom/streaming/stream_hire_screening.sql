WITH judged AS (
    SELECT request_id, concat_ws(',',
        CASE WHEN age NOT BETWEEN 18 AND 65 THEN 'chk_age' END,
        CASE WHEN salary <= 0 THEN 'chk_salary' END,
        CASE WHEN status <> 'DEFAULT' AND lower(rtrim(status, ' ')) NOT IN ('active', 'inactive', 'pending')
             THEN 'chk_status' END,
        CASE WHEN dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments) THEN 'fk_dept' END,
        CASE WHEN manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM employees)
             THEN 'fk_manager' END,
        CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'not_null' END,
        CASE WHEN lower(rtrim(email, ' ')) IN (SELECT lower(rtrim(email, ' ')) FROM employees)
             THEN 'uq_email' END
    ) AS broken_rules
    FROM hire_requests
)
SELECT *, broken_rules = '' AS accepted FROM judged
