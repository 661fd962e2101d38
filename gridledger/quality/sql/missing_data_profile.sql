SELECT state, count(DISTINCT plant_id) AS plants,
       count(DISTINCT plant_id) FILTER (county_name = 'NA') AS no_county,
       count(DISTINCT plant_id) FILTER (latitude IS NULL OR longitude IS NULL) AS no_coordinates,
       count(DISTINCT plant_id) FILTER (plant_id NOT IN (SELECT plant_id FROM production))
           AS no_production,
       count(gen_id) AS generators,
       count(gen_id) FILTER (coalesce(ba_code, 'UNKNOWN') = 'UNKNOWN') AS no_authority,
       count(gen_id) - count(nameplate_mw) AS no_capacity,
       count(gen_id) - count(has_history) AS no_status
FROM plants LEFT JOIN generators USING (plant_id)
LEFT JOIN (SELECT DISTINCT plant_id, gen_id, true AS has_history FROM status_intervals)
USING (plant_id, gen_id)
GROUP BY state
