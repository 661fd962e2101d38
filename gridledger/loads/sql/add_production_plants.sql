WITH usable AS (
    FROM {{typed_production_feed}} ANTI JOIN plants USING (plant_id)
    WHERE plant_id IS NOT NULL AND report_month IS NOT NULL AND state IS NOT NULL
)
SELECT u.plant_id, l.plant_name, upper(u.state) AS state, 'NA' AS county_name
FROM usable u
LEFT JOIN {{listed_plants}} l ON l.plant_id = u.plant_id AND l.feed = 'production'
WHERE u.plant_id IN (SELECT plant_id FROM usable WHERE fuel_code IS DISTINCT FROM 'ALL')
QUALIFY row_number() OVER (PARTITION BY u.plant_id ORDER BY report_month, seq) = 1
