SELECT project_id, project_name, count(*) AS members, (sum(hours) // count(hours))::BIGINT AS avg_hours,
       sum(hours)::BIGINT AS total_hours
FROM projects JOIN emp_projects USING (project_id)
GROUP BY project_id, project_name
HAVING members >= 2 AND avg_hours > 40
