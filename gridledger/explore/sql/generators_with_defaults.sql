SELECT plant_id, gen_id, coalesce(ba_code, 'UNKNOWN') AS ba_code,
       CAST(coalesce(nameplate_mw, 0) AS DECIMAL(6,2)) AS nameplate_mw
FROM generators
