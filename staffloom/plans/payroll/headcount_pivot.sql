WITH staff AS (
    SELECT lower(rtrim(dept_name, ' ')) AS name
    FROM employees JOIN departments USING (dept_id)
    WHERE lower(rtrim(status, ' ')) = 'active'
)
SELECT count(*) FILTER (name = 'field service') AS field_service,
       count(*) FILTER (name = 'talent') AS talent,
       count(*) FILTER (name = 'treasury') AS treasury,
       count(*) FILTER (name = 'brand studio') AS brand_studio,
       count(*) FILTER (name = 'logistics') AS logistics
FROM staff
