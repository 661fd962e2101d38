WITH sums AS (
    SELECT state, fuel_id, subcategory, sum(net_generation) AS net
    FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
    WHERE year(report_month) = 2021 AND subcategory IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT state, max(net) AS net, sum(sums.net) AS total FROM sums GROUP BY state
)
SELECT state, subcategory AS primary_fuel,
       round(CAST(net * 100000 AS HUGEINT) / nullif(CAST(total * 100 AS HUGEINT), 0)) / 10
              AS share_pct,
       CAST(total AS DECIMAL(24,2)) AS state_generation
FROM sums JOIN totals USING (state, net)
ORDER BY state_generation DESC
