WITH merged AS MATERIALIZED (WITH fuels AS {{first_fuels}} FROM {{merge_fuel_lists}}),
fuels AS (FROM merged),
generator_feed AS MATERIALIZED {{accepted_generator_responses}},
production_feed AS {{production_feed_from_responses}},
fleet AS (
    SELECT plant_id, count(DISTINCT gen_id) AS generators, count(*) AS intervals
    FROM {{stream_status_intervals}} GROUP BY ALL
), output AS (
    SELECT plant_id, count(*) AS facts, sum(net_generation) AS net
    FROM {{stream_production_load}} GROUP BY ALL
)
SELECT plant_id, coalesce(generators, 0) AS generators, coalesce(intervals, 0) AS intervals,
       coalesce(facts, 0) AS facts, CAST(net AS DECIMAL(24,2)) AS net_generation
FROM fleet FULL JOIN output USING (plant_id)
