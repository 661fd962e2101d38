SELECT state, county_name, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation,
       2021 AS year
FROM production JOIN plants USING (plant_id)
WHERE year(report_month) = 2021
GROUP BY state, county_name
