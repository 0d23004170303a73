WITH staged AS (
    SELECT emp_id, dept_id, budget, salary, round(salary * 1.10, 2) AS raised,
           list_position(['field service', 'treasury'], lower(rtrim(dept_name, ' '))) AS stage
    FROM employees LEFT JOIN departments USING (dept_id)
),
failures AS (
    SELECT stage FROM staged
    GROUP BY stage, dept_id, budget
    HAVING sum(raised) > budget OR max(abs(raised)) > 99999999.99
),
judged AS (
    SELECT *, CASE WHEN stage IS NULL THEN 'none'
                   WHEN stage = (SELECT min(stage) FROM failures) THEN 'undone'
                   WHEN stage > (SELECT min(stage) FROM failures) THEN 'skipped'
                   ELSE 'kept' END AS outcome
    FROM staged
)
SELECT emp_id, salary AS old_salary, if(outcome = 'kept', raised, salary)::DECIMAL(10, 2) AS new_salary,
       outcome
FROM judged
