SELECT entity_id, entity_name, CAST(sum(nameplate_mw) AS DECIMAL(16,2)) AS capacity_mw,
       sector_code, sector_name
FROM {{available_generators}} JOIN entities USING (entity_id)
WHERE sector_code IS NOT NULL
GROUP BY ALL ORDER BY capacity_mw DESC NULLS LAST
