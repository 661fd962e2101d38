WITH followed AS (
    SELECT * FROM {{judged_production_feed}} WHERE reason IS NULL
    QUALIFY prime_mover IS NOT DISTINCT FROM
            first_value(prime_mover)
            OVER (PARTITION BY plant_id, report_month, fuel_id ORDER BY seq)
), fresh AS (
    SELECT plant_id, report_month, fuel_id, net, gross FROM followed
    QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, fuel_id ORDER BY seq DESC) = 1
)
SELECT plant_id, report_month, fuel_id, if(p.plant_id IS NULL, 'insert', 'update') AS action,
       net AS net_generation, gross AS gross_generation,
       p.net_generation AS old_net, p.gross_generation AS old_gross
FROM fresh LEFT JOIN production p USING (plant_id, report_month, fuel_id)
WHERE p.plant_id IS NULL
   OR net IS DISTINCT FROM p.net_generation OR gross IS DISTINCT FROM p.gross_generation
