-- Typed generation records except subtotals, with their fuel and the reason for refusing them.
SELECT r.*, f.fuel_id,
       CASE WHEN plant_id IS NULL THEN 'no_key'
            WHEN report_month IS NULL THEN 'bad_period'
            WHEN f.fuel_id IS NULL THEN 'unknown_fuel'
            WHEN net_generation IS NOT NULL AND net IS NULL THEN 'bad_net'
            WHEN gross_generation IS NOT NULL AND gross IS NULL THEN 'bad_gross' END AS reason
FROM {{typed_production_feed}} r
LEFT JOIN {{fuel_ids}} f ON f.fuel_key = strip_accents(lower(r.fuel_code))
WHERE r.fuel_code IS DISTINCT FROM 'ALL'
