WITH bookings AS (SELECT * FROM emp_projects JOIN projects USING (project_id) WHERE start_date <= end_date)
SELECT emp_id, a.project_id AS project_id_a, b.project_id AS project_id_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INTEGER AS overlap_days
FROM bookings a JOIN bookings b USING (emp_id)
WHERE a.project_id < b.project_id AND overlap_start <= overlap_end
