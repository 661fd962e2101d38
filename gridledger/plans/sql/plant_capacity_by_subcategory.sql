SELECT plant_id, plant_name, min(entity_name) AS entity_name, subcategory, state, county_name,
       CAST(sum(nameplate_mw) AS DECIMAL(16,2)) AS subcategory_mw,
       CAST(sum(sum(nameplate_mw)) OVER (PARTITION BY plant_id) AS DECIMAL(16,2)) AS plant_mw
FROM {{available_generators}}
JOIN plants USING (plant_id) LEFT JOIN entities USING (entity_id) JOIN fuels USING (fuel_id)
WHERE subcategory IS NOT NULL
GROUP BY plant_id, plant_name, subcategory, state, county_name
