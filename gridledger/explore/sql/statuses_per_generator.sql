SELECT plant_id, gen_id, string_agg(DISTINCT status, ', ' ORDER BY status) AS statuses
FROM status_intervals GROUP BY plant_id, gen_id
