SELECT plant_id, report_month, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net
FROM production GROUP BY ALL
