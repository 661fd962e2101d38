SELECT * FROM {{typed_generator_feed}}
WHERE report_month IS NOT NULL AND gen_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id, gen_id ORDER BY report_month, seq) = 1
