SELECT entity_id, CAST(year(report_month) AS INTEGER) AS year, count(DISTINCT plant_id) AS plants,
       sum(net * coalesce(part, 1)) AS net_generation
FROM {{plant_months}}
LEFT JOIN (
    SELECT *, nameplate_mw / sum(nameplate_mw) OVER (PARTITION BY plant_id, report_month) AS part
    FROM {{available_generator_months}} WHERE nameplate_mw > 0
) USING (plant_id, report_month)
WHERE net IS NOT NULL
GROUP BY 1, 2
