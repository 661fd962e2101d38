SELECT DISTINCT plant_id FROM production WHERE gross_generation = 999999.99
