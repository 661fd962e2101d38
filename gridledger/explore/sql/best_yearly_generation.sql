SELECT plant_id, CAST(max(net) AS DECIMAL(24,2)) AS best_generation
FROM (
    SELECT plant_id, sum(net_generation) AS net
    FROM production GROUP BY plant_id, year(report_month)
)
GROUP BY plant_id
