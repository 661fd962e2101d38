SELECT DISTINCT seq, plant_id, reason FROM {{judged_generator_feed}} WHERE reason IS NOT NULL
