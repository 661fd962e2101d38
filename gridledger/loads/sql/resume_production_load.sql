WITH final AS (
    SELECT plant_id, net_generation, 'skipped' AS outcome FROM production
    UNION ALL
    SELECT plant_id, net_generation, 'loaded'
    FROM {{stream_production_load}} ANTI JOIN production USING (plant_id)
)
SELECT plant_id, coalesce(min(final.outcome), 'empty') AS outcome, count(final.outcome) AS facts,
       CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM (SELECT DISTINCT plant_id FROM production_feed) LEFT JOIN final USING (plant_id)
GROUP BY plant_id
