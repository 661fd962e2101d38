SELECT state, subcategory, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
WHERE subcategory <> 'Storage'
GROUP BY state, subcategory
