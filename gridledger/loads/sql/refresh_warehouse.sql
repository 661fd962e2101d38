-- Each stage's statement on the tables so far, and then what differs from the stored tables.
WITH generator_feed AS MATERIALIZED {{accepted_generator_responses}},
production_feed AS MATERIALIZED {{production_feed_from_responses}},
inventoried AS MATERIALIZED (SELECT * EXCLUDE (action) FROM {{upsert_plants}}),
listed AS MATERIALIZED (
    WITH plants AS (FROM inventoried) FROM plants UNION ALL FROM {{add_production_plants}}
), located AS MATERIALIZED (
    SELECT plant_id, l.plant_name, coalesce(b.state, l.state) AS state,
           coalesce(b.county_name, l.county_name) AS county_name, latitude, longitude
    FROM listed l LEFT JOIN plants USING (plant_id)
    LEFT JOIN (WITH plants AS (FROM listed) FROM {{backfill_counties_from_atlas}}) b USING (plant_id)
), new_plants AS (
    SELECT plant_id, plant_name, state, county_name, c.latitude, c.longitude
    FROM located JOIN (WITH plants AS (FROM located) FROM {{attach_coordinates}}) c USING (plant_id)
), labels AS (
    SELECT fuel_id, subcategory,
           first_value(category) OVER (PARTITION BY subcategory ORDER BY line_no) AS parent
    FROM fuel_taxonomy WHERE category <> '' AND subcategory <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fuel_id)
), new_intervals AS MATERIALIZED (SELECT * EXCLUDE (from_feed) FROM {{load_status_intervals}}),
updates AS (
    SELECT 'plants' AS table_name, plant_id AS subject_id,
           concat_ws(',', if(o.county_name IS DISTINCT FROM n.county_name, 'county_name', NULL),
                     if(o.latitude IS DISTINCT FROM n.latitude, 'latitude', NULL),
                     if(o.longitude IS DISTINCT FROM n.longitude, 'longitude', NULL),
                     if(o.plant_name IS DISTINCT FROM n.plant_name, 'plant_name', NULL),
                     if(o.state IS DISTINCT FROM n.state, 'state', NULL)) AS differing
    FROM plants o JOIN new_plants n USING (plant_id)
    UNION ALL
    SELECT 'fuels', fuel_id,
           concat_ws(',', if(o.category IS DISTINCT FROM n.parent, 'category', NULL),
                     if(o.subcategory IS DISTINCT FROM n.subcategory, 'subcategory', NULL))
    FROM fuels o JOIN labels n USING (fuel_id)
), changes AS (
    SELECT table_name, subject_id, 0 AS sign, differing FROM updates WHERE differing <> ''
    UNION ALL SELECT 'plants', plant_id, 1, NULL FROM listed ANTI JOIN plants USING (plant_id)
    UNION ALL SELECT 'fuels', fuel_id, 1, NULL FROM {{merge_fuel_lists}} WHERE is_new
    UNION ALL SELECT 'entities', entity_id, 1, NULL FROM {{load_entities}} WHERE is_new
    UNION ALL SELECT 'generators', plant_id, 1, NULL FROM {{load_generators}} WHERE is_new
    UNION ALL SELECT 'production', plant_id, 1, NULL FROM {{load_production}} WHERE is_new
    UNION ALL SELECT 'status_intervals', plant_id, 1, NULL
              FROM (FROM new_intervals EXCEPT FROM status_intervals)
    UNION ALL SELECT 'status_intervals', plant_id, -1, NULL
              FROM (FROM status_intervals EXCEPT FROM new_intervals)
)
SELECT table_name, subject_id, count(*) FILTER (sign = 1) AS inserted,
       count(*) FILTER (sign = 0) AS updated, count(*) FILTER (sign = -1) AS deleted,
       max(differing) AS changed_columns
FROM changes GROUP BY ALL
