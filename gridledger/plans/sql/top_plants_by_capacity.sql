WITH owned AS (FROM generators SEMI JOIN entities USING (entity_id))
FROM (WITH generators AS (FROM owned) FROM {{plant_capacity_by_subcategory}})
ORDER BY plant_mw DESC NULLS LAST, plant_id, subcategory LIMIT 10
