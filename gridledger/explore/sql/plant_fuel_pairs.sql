SELECT plant_id, fuel_id FROM production GROUP BY ALL
