WITH entries AS (SELECT emp_id, unnest(string_split(phones, ';')) AS entry FROM employee_details),
parsed AS (
    SELECT DISTINCT emp_id, lower(trim(split_part(entry, ':', 1), ' ')) AS kind,
           trim(substr(entry, instr(entry, ':') + 1), ' ') AS number
    FROM entries
    WHERE contains(entry, ':')
)
SELECT emp_id, first_name || ' ' || last_name AS full_name,
       string_agg(kind || ': ' || number, ' | ' ORDER BY kind || ': ' || number) AS all_phones,
       count(*) AS phone_count
FROM employees JOIN parsed USING (emp_id)
WHERE kind IN ('mobile', 'home', 'work') AND length(number) BETWEEN 1 AND 15
GROUP BY ALL
