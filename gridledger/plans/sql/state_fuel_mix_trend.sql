WITH mix AS (
    SELECT state, CAST(year(report_month) AS INTEGER) AS year,
           coalesce(category, 'Unclassified') AS category,
           CAST(sum(net_generation) AS DECIMAL(24,2)) AS net
    FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
    WHERE subcategory <> 'Storage' AND net_generation IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT m.state, m.year, m.category, m.net AS net_generation,
       m.net / nullif(sum(m.net) OVER (PARTITION BY m.state, m.year), 0) AS share,
       p.net AS previous_generation, CASE WHEN p.net > 0 THEN (m.net - p.net) / p.net END AS growth
FROM mix m LEFT JOIN mix p ON p.state = m.state AND p.category = m.category AND p.year = m.year - 1
