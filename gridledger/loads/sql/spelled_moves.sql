-- The rows of moves (plant_id, state, county_name), under each county's established spelling.
SELECT m.* REPLACE (coalesce(
           (SELECT arg_min(p.county_name, p.plant_id) FROM plants p
            WHERE p.state = m.state
              AND strip_accents(lower(p.county_name)) = strip_accents(lower(m.county_name))),
           first_value(m.county_name) OVER (
               PARTITION BY m.state, strip_accents(lower(m.county_name)) ORDER BY m.plant_id)
       ) AS county_name)
FROM moves m
