SELECT CAST(year(start_month) AS INTEGER) AS year, from_entity_id, entity_id AS to_entity_id,
       count(*) AS transfers, CAST(sum(coalesce(nameplate_mw, 0)) AS DECIMAL(16,2)) AS capacity_mw
FROM (
    SELECT *, lag(entity_id IGNORE NULLS)
              OVER (PARTITION BY plant_id, gen_id ORDER BY start_month) AS from_entity_id
    FROM {{generator_history}}
)
WHERE from_entity_id <> entity_id
GROUP BY 1, 2, 3
