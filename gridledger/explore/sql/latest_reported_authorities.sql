SELECT DISTINCT ON (plant_id, gen_id) plant_id, gen_id, report_month, ba_code
FROM {{typed_generator_feed}}
WHERE gen_id IS NOT NULL AND report_month IS NOT NULL AND ba_code IS NOT NULL
ORDER BY plant_id, gen_id, report_month DESC, seq
