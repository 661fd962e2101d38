SELECT fuel_id, fuel_code, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM fuels LEFT JOIN production USING (fuel_id) GROUP BY fuel_id, fuel_code
