WITH cells AS (
    SELECT state, subcategory, sum(net_generation) AS net
    FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
    WHERE year(report_month) = 2021 AND subcategory <> 'Storage'
    GROUP BY ALL
), grid AS (
    SELECT state, unnest((SELECT list(DISTINCT f.subcategory) FROM fuels f
                          WHERE f.subcategory <> 'Storage')) AS subcategory
    FROM (SELECT DISTINCT state FROM cells)
)
SELECT state, subcategory, CAST(coalesce(net, 0) AS DECIMAL(24,2)) AS net_generation
FROM grid LEFT JOIN cells USING (state, subcategory)
