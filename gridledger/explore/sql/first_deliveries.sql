SELECT DISTINCT * FROM production_feed
WHERE seq IN (SELECT min(seq) FROM production_feed GROUP BY plant_id)
