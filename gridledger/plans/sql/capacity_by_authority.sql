SELECT *, capacity_mw / nullif(sum(capacity_mw) OVER (PARTITION BY ba_code), 0) AS share
FROM (
    SELECT coalesce(ba_code, 'UNKNOWN') AS ba_code, coalesce(category, 'Unclassified') AS category,
           count(*) AS generators, count(DISTINCT entity_id) AS owners,
           CAST(sum(coalesce(nameplate_mw, 0)) AS DECIMAL(16,2)) AS capacity_mw
    FROM {{available_generators}} LEFT JOIN fuels USING (fuel_id)
    GROUP BY 1, 2
)
