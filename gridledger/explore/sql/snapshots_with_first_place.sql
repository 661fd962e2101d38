SELECT seq, plant_id, gen_id, report_month, first_value(plant_name) OVER oldest AS plant_name,
       first_value(state) OVER oldest AS state, first_value(county) OVER oldest AS county
FROM {{typed_generator_feed}}
WHERE gen_id IS NOT NULL AND report_month IS NOT NULL
WINDOW oldest AS (PARTITION BY plant_id ORDER BY report_month, seq)
