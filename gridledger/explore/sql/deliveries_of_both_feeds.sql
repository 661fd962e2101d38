SELECT 'generator' AS feed, seq, plant_id, period FROM generator_feed
UNION ALL
SELECT 'production', seq, plant_id, period FROM production_feed
