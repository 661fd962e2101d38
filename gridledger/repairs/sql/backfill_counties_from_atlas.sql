WITH lines AS {{atlas_with_states}}, tried AS (
    SELECT p.plant_id, p.state, l.atlas_state, l.county,
           CASE WHEN l.line_no IS NULL THEN 'not_listed'
                WHEN EXISTS (FROM lines o WHERE o.plant_id = p.plant_id
                             AND (o.county IS NULL OR o.state_name IS NULL)) THEN 'incomplete'
                WHEN l.atlas_state IS NULL THEN 'unknown_state'
                ELSE 'fixed' END AS outcome
    FROM plants p LEFT JOIN lines l ON l.plant_id = p.plant_id
    WHERE p.county_name = 'NA'
    QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY l.line_no) = 1
), moves AS (
    SELECT plant_id, atlas_state AS state, county AS county_name FROM tried WHERE outcome = 'fixed'
)
SELECT plant_id, coalesce(m.state, t.state) AS state, coalesce(m.county_name, 'NA') AS county_name,
       outcome
FROM tried t LEFT JOIN {{spelled_moves}} m USING (plant_id)
