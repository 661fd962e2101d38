WITH merged AS {{merge_fuel_lists}}
SELECT DISTINCT seq, plant_id, reason,
       CASE reason WHEN 'bad_period' THEN period WHEN 'unknown_fuel' THEN fuel_code
                   WHEN 'bad_net' THEN net_generation ELSE gross_generation END AS bad_value
FROM (WITH fuels AS (FROM merged) FROM {{judged_production_feed}})
WHERE reason IS NOT NULL
