SELECT state, county_name, row_number() OVER (ORDER BY is_new, turn) AS county_id, is_new
FROM (
    SELECT * FROM (
        SELECT upper(state) AS state, county_name, false AS is_new, plant_id AS turn FROM plants
        UNION ALL
        SELECT upper(state), coalesce(county, 'NA'), true, seq
        FROM generator_feed WHERE state IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY state, strip_accents(lower(county_name))
                               ORDER BY is_new, turn) = 1
)
