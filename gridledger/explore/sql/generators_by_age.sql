SELECT * FROM generators ORDER BY operating_month NULLS FIRST, plant_id, gen_id
