SELECT plant_id, fuel_id, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM production GROUP BY plant_id, fuel_id
