WITH merged AS {{merge_fuel_lists}}, production_feed AS {{production_feed_from_responses}}
SELECT *, false AS is_new FROM production
UNION ALL
SELECT * EXCLUDE (seq), true
FROM (WITH fuels AS (FROM merged) FROM {{stream_production_load}})
ANTI JOIN production USING (plant_id, report_month, fuel_id)
