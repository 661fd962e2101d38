WITH usable AS (
    FROM {{typed_production_feed}} WHERE report_month IS NOT NULL AND net IS NOT NULL
), subtotals AS (
    SELECT plant_id, report_month, arg_min(net, seq) AS subtotal
    FROM usable WHERE fuel_code = 'ALL' GROUP BY ALL
), details AS (
    SELECT plant_id, report_month, CAST(sum(net) AS DECIMAL(24,2)) AS detail_total
    FROM (
        FROM usable WHERE fuel_code <> 'ALL'
        QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, upper(fuel_code),
               prime_mover
                                   ORDER BY seq) = 1
    )
    GROUP BY ALL
)
SELECT plant_id, report_month, subtotal, detail_total,
       CAST(subtotal - detail_total AS DECIMAL(24,2)) AS difference,
       CASE WHEN subtotal IS NULL THEN 'no_subtotal' WHEN detail_total IS NULL THEN 'no_detail'
            ELSE 'mismatch' END AS problem
FROM subtotals FULL JOIN details USING (plant_id, report_month)
WHERE coalesce(abs(subtotal - detail_total) > 1, true)
