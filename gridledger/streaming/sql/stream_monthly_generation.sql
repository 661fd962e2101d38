SELECT report_month, subcategory, count(*) AS records,
       CAST(sum(net) AS DECIMAL(24,2)) AS net_generation
FROM (
    SELECT * FROM {{judged_production_feed}} WHERE reason IS NULL OR reason = 'bad_gross'
    QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, fuel_id, prime_mover
                               ORDER BY seq DESC) = 1
) JOIN fuels USING (fuel_id)
WHERE subcategory <> 'Storage'
GROUP BY report_month, subcategory
