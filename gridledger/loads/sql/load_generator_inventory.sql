WITH generator_feed AS MATERIALIZED {{accepted_generator_responses}}
SELECT g.*, count(i.start_month) AS intervals
FROM {{load_generators}} g
LEFT JOIN {{load_status_intervals}} i ON i.plant_id = g.plant_id AND i.gen_id = g.gen_id
GROUP BY ALL
