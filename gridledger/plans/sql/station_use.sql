SELECT subcategory, year, count(gross) AS usable_rows, count(*) - count(gross) AS unusable_rows,
       CAST(sum(gross) AS DECIMAL(24,2)) AS gross_generation,
       CAST(sum(gross - net_generation) AS DECIMAL(24,2)) AS own_use,
       sum(gross - net_generation) / sum(gross) AS own_use_share
FROM (
    SELECT subcategory, CAST(year(report_month) AS INTEGER) AS year, net_generation,
           CASE WHEN net_generation IS NOT NULL AND gross_generation > 0
                THEN nullif(gross_generation, 999999.99) END AS gross
    FROM production JOIN fuels USING (fuel_id) WHERE subcategory <> 'Storage'
)
GROUP BY subcategory, year
