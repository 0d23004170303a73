WITH spans AS (SELECT * FROM projects WHERE start_date <= end_date)
SELECT a.project_id, count(*) - 1 AS company_overlaps,
       count(*) FILTER (b.dept_id = a.dept_id AND b.project_id <> a.project_id) AS dept_overlaps
FROM spans a JOIN spans b ON b.start_date <= a.end_date AND a.start_date <= b.end_date
GROUP BY a.project_id
