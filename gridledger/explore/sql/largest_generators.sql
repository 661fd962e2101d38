SELECT * FROM generators ORDER BY nameplate_mw DESC NULLS LAST, plant_id, gen_id LIMIT 10
