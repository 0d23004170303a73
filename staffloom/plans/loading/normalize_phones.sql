WITH entries AS (SELECT emp_id, unnest(string_split(phones, ';')) AS entry FROM employee_details),
parsed AS (
    SELECT emp_id, lower(trim(split_part(entry, ':', 1), ' ')) AS kind,
           trim(substr(entry, instr(entry, ':') + 1), ' ') AS phone_no
    FROM entries
    WHERE contains(entry, ':')
)
SELECT emp_id, phone_no, min(kind) AS phone_type
FROM parsed
WHERE kind IN ('mobile', 'home', 'work') AND length(phone_no) BETWEEN 1 AND 15
GROUP BY emp_id, phone_no
