SELECT * FROM (
    SELECT line_no, plant_id, state, county_name, atlas_state, county AS atlas_county,
           CASE WHEN strip_accents(lower(atlas_state)) <> strip_accents(lower(state)) THEN 'state'
                WHEN county_name <> 'NA'
                 AND strip_accents(lower(county)) <> strip_accents(lower(county_name)) THEN 'county'
           END AS conflict
    FROM {{atlas_with_states}} JOIN plants USING (plant_id)
)
WHERE conflict IS NOT NULL
