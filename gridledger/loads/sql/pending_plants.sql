SELECT * FROM {{listed_plants}}
WHERE CASE feed WHEN 'generator' THEN plant_id NOT IN (SELECT plant_id FROM status_intervals)
                ELSE plant_id NOT IN (SELECT plant_id FROM production) END
