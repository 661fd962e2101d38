SELECT * FROM production_feed WHERE fuel_code IS NULL OR fuel_code <> 'ALL'
