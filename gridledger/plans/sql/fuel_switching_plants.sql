WITH leaders AS (
    SELECT * FROM (
        SELECT plant_id, CAST(year(report_month) AS INTEGER) AS year, subcategory,
               CAST(sum(net_generation) AS DECIMAL(24,2)) AS net
        FROM production JOIN fuels USING (fuel_id)
        WHERE subcategory <> 'Storage' AND net_generation IS NOT NULL GROUP BY ALL
    )
    QUALIFY rank() OVER (PARTITION BY plant_id, year ORDER BY net DESC, subcategory) = 1 AND net > 0
)
SELECT b.plant_id, b.year, a.subcategory AS from_subcategory, a.net AS from_generation,
       b.subcategory AS to_subcategory, b.net AS to_generation
FROM leaders a JOIN leaders b ON b.plant_id = a.plant_id AND b.year = a.year + 1
WHERE a.subcategory <> b.subcategory
