SELECT state, count(*) AS owners, CAST(sum(mw) AS DECIMAL(16,2)) AS capacity_mw,
       first(entity_id ORDER BY mw DESC, entity_id) AS top_entity_id, max(part) AS top_share,
       sum(part * part) AS concentration
FROM (
    SELECT state, entity_id, sum(nameplate_mw) AS mw,
           sum(nameplate_mw) / sum(sum(nameplate_mw)) OVER (PARTITION BY state) AS part
    FROM {{available_generators}} JOIN plants USING (plant_id)
    WHERE entity_id IS NOT NULL AND nameplate_mw > 0
    GROUP BY state, entity_id
)
GROUP BY state
