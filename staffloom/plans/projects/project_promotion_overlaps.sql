SELECT project_id, promo_id, project_name, promo_name,
       greatest(p.start_date, m.start_date) AS overlap_start,
       least(p.end_date, m.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM projects p
JOIN promotions m ON p.start_date <= m.end_date AND m.start_date <= p.end_date
WHERE p.start_date <= p.end_date AND m.start_date <= m.end_date
