WITH matches AS (
    SELECT a.line_no, a.plant_id AS atlas_plant_id, a.atlas_state AS state, p.plant_id,
           count(p.plant_id) OVER (PARTITION BY a.line_no) AS candidates,
           p.county_name = 'NA' AND a.county IS NOT NULL AS county,
           p.latitude + p.longitude IS NULL AND a.latitude + a.longitude IS NOT NULL AS coordinates
    FROM (FROM {{atlas_with_states}} ANTI JOIN plants USING (plant_id)) a
    LEFT JOIN plants p ON strip_accents(lower(p.plant_name)) = strip_accents(lower(a.plant_name))
                      AND strip_accents(lower(p.state)) = strip_accents(lower(a.atlas_state))
)
SELECT DISTINCT line_no, atlas_plant_id, state, candidates,
       if(candidates = 1, plant_id, NULL) AS plant_id, candidates = 1 AND county AS offers_county,
       candidates = 1 AND coordinates AS offers_coordinates
FROM matches
