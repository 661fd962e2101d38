SELECT plant_id, gen_id, status, CAST(start_month AS VARCHAR) AS start_month,
       CAST(end_month AS VARCHAR) AS end_month
FROM status_intervals
