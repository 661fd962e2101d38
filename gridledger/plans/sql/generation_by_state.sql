SELECT state, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM production JOIN plants USING (plant_id)
WHERE year(report_month) = 2021
GROUP BY state ORDER BY 2 DESC NULLS LAST
