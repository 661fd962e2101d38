SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY period NULLS FIRST, seq) AS position
FROM (SELECT DISTINCT plant_id, period, seq FROM production_feed)
