WITH entries AS (SELECT *, unnest(string_split(phones, ';')) AS entry FROM employee_details),
parsed AS (
    SELECT emp_id, detail_id, trim(substr(entry, instr(entry, ':') + 1), ' ') AS number,
           list_position(['work', 'mobile', 'home'], lower(trim(split_part(entry, ':', 1), ' '))) AS preference
    FROM entries
    WHERE contains(entry, ':')
)
SELECT emp_id, number AS phone, detail_id
FROM employees JOIN parsed USING (emp_id)
WHERE employees.phone IS NULL AND preference IS NOT NULL AND length(number) BETWEEN 1 AND 15
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY detail_id DESC, preference, number) = 1
