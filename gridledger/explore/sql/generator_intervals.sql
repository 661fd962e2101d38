SELECT plant_id, gen_id, entity_id, fuel_id, nameplate_mw, status, start_month, end_month
FROM generators JOIN status_intervals USING (plant_id, gen_id)
