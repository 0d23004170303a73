WITH addresses AS (SELECT * REPLACE (rtrim(zip_code, ' ') AS zip_code) FROM employee_details),
zips AS (
    SELECT zip_code, city, state
    FROM addresses
    WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY zip_code, city, state
    QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, city, state) = 1
)
SELECT detail_id, emp_id, zip_code, z.city, z.state,
       z.city IS DISTINCT FROM a.city OR z.state IS DISTINCT FROM a.state AS differs
FROM addresses a LEFT JOIN zips z USING (zip_code)
