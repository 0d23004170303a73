WITH figures AS (
    SELECT {'rows': count(*), 'filled': count(COLUMNS(*)), 'different': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR}
    FROM employees
)
SELECT column_name, f.rows AS row_count, f.rows - f.filled AS null_count, f.different AS distinct_count,
       if(column_name = 'created_at', split_part(f.low, '.', 1), f.low) AS min_value,
       if(column_name = 'created_at', split_part(f.high, '.', 1), f.high) AS max_value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE f)
