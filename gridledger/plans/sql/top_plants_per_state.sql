SELECT state, year,
       CAST(rank() OVER (PARTITION BY state, year ORDER BY net DESC, plant_id) AS INTEGER) AS place,
       plant_id, plant_name, CAST(net AS DECIMAL(24,2)) AS net_generation,
       net / nullif(sum(net) OVER (PARTITION BY state, year), 0) AS share
FROM (
    SELECT state, CAST(year(report_month) AS INTEGER) AS year, plant_id, plant_name,
           sum(net_generation) AS net
    FROM production JOIN plants USING (plant_id) WHERE net_generation IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
