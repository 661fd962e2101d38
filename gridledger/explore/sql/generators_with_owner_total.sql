SELECT plant_id, gen_id, entity_id, nameplate_mw,
       CAST(sum(nameplate_mw) OVER (PARTITION BY entity_id) AS DECIMAL(16,2)) AS owner_mw
FROM generators
