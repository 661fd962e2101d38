WITH oldest AS (
    SELECT plant_id, plant_name, upper(state) AS state, coalesce(county, 'NA') AS county_name
    FROM {{typed_generator_feed}}
    WHERE report_month IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY report_month, seq) = 1
), moves AS (
    SELECT o.* FROM oldest o LEFT JOIN plants p ON p.plant_id = o.plant_id
    WHERE p.plant_id IS NULL OR p.county_name = 'NA' AND o.county_name <> 'NA'
)
SELECT coalesce(p.plant_id, m.plant_id) AS plant_id,
       if(p.plant_id IS NULL, m.plant_name, p.plant_name) AS plant_name,
       coalesce(m.state, p.state) AS state, coalesce(m.county_name, p.county_name) AS county_name,
       CASE WHEN p.plant_id IS NULL THEN 'inserted' WHEN m.plant_id IS NULL THEN 'kept'
            ELSE 'located' END AS action
FROM plants p FULL JOIN {{spelled_moves}} m ON m.plant_id = p.plant_id
