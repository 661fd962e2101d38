WITH unlocated AS (FROM plants WHERE county_name = 'NA'), moves AS (
    SELECT plant_id, upper(state) AS state, county AS county_name, report_month AS source_month
    FROM {{typed_generator_feed}} SEMI JOIN unlocated USING (plant_id)
    WHERE report_month IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY report_month DESC, seq) = 1
)
SELECT plant_id, coalesce(m.state, u.state) AS state, coalesce(m.county_name, 'NA') AS county_name,
       source_month
FROM unlocated u LEFT JOIN {{spelled_moves}} m USING (plant_id)
