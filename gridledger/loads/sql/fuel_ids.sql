-- The fuel that each code stands for.
SELECT strip_accents(lower(fuel_code)) AS fuel_key, min(fuel_id) AS fuel_id FROM fuels GROUP BY ALL
