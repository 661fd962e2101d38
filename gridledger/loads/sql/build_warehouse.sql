-- Each stage's statement, with the tables built so far in place of the stored ones.
WITH fuels AS MATERIALIZED {{first_fuels}},
generator_feed AS MATERIALIZED {{accepted_generator_responses}},
production_feed AS MATERIALIZED {{production_feed_from_responses}},
merged AS MATERIALIZED {{merge_fuel_lists}},
classes AS (WITH fuels AS (FROM merged) FROM {{load_fuel_hierarchy}}),
loaded AS (WITH fuels AS (FROM merged) FROM {{stream_production_load}}),
no_plants AS (FROM plants LIMIT 0),
inventoried AS MATERIALIZED (
    WITH plants AS (FROM no_plants) SELECT * EXCLUDE (action) FROM {{upsert_plants}}
), all_plants AS MATERIALIZED (
    WITH plants AS (FROM inventoried) FROM plants UNION ALL FROM {{add_production_plants}}
), located AS MATERIALIZED (
    WITH plants AS (FROM all_plants)
    SELECT plant_id, plant_name, coalesce(b.state, p.state) AS state,
           coalesce(b.county_name, p.county_name) AS county_name,
           NULL::DECIMAL(9,6) AS latitude, NULL::DECIMAL(9,6) AS longitude
    FROM plants p LEFT JOIN {{backfill_counties_from_atlas}} b USING (plant_id)
), placed AS (
    WITH plants AS (FROM located) FROM {{attach_coordinates}}
), fleet AS (
    SELECT plant_id, count(DISTINCT gen_id) AS generators, count(*) AS intervals
    FROM {{stream_status_intervals}} GROUP BY ALL
), output AS (
    SELECT plant_id, count(*) AS facts, count(subcategory) AS classified, sum(net_generation) AS net
    FROM loaded JOIN classes USING (fuel_id) GROUP BY ALL
)
SELECT plant_id, plant_name, state, county_name, placed.latitude, placed.longitude,
       coalesce(generators, 0) AS generators, coalesce(intervals, 0) AS intervals,
       coalesce(facts, 0) AS facts, coalesce(classified, 0) AS classified_facts,
       CAST(net AS DECIMAL(24,2)) AS net_generation
FROM located JOIN placed USING (plant_id)
LEFT JOIN fleet USING (plant_id) LEFT JOIN output USING (plant_id)
