WITH runs AS {{stream_status_intervals}}
SELECT plant_id, gen_id, status, start_month, end_month, true AS from_feed FROM runs
UNION ALL
SELECT *, false FROM status_intervals ANTI JOIN runs USING (plant_id, gen_id)
