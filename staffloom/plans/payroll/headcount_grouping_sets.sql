WITH staff AS (SELECT dept_id, lower(rtrim(status, ' ')) AS status FROM employees),
lines AS (
    SELECT 'dept_status' AS grouped_by, dept_id, status FROM staff
    UNION ALL SELECT 'dept', dept_id, NULL FROM staff
    UNION ALL SELECT 'status', NULL, status FROM staff
    UNION ALL SELECT 'all', NULL, NULL FROM staff
)
SELECT grouped_by, dept_id, status, count(*) AS headcount FROM lines GROUP BY ALL
