WITH after_atlas AS (
    SELECT plant_id, coalesce(b.state, p.state) AS state,
           coalesce(b.county_name, p.county_name) AS county_name,
           CASE WHEN p.county_name <> 'NA' THEN 'stored' WHEN outcome = 'fixed' THEN 'atlas'
                ELSE 'none' END AS origin
    FROM plants p LEFT JOIN {{backfill_counties_from_atlas}} b USING (plant_id)
), from_feed AS (
    WITH plants AS (FROM after_atlas) FROM {{backfill_counties_from_feed}}
)
SELECT plant_id, coalesce(f.state, a.state) AS state,
       coalesce(f.county_name, a.county_name) AS county_name, latitude, longitude,
       if(source_month IS NULL, origin, 'feed') AS county_source
FROM after_atlas a JOIN {{attach_coordinates}} USING (plant_id)
LEFT JOIN from_feed f USING (plant_id)
