SELECT plant_id, report_month, fuel_id, count(*) AS prime_movers,
       CAST(sum(net) AS DECIMAL(24,2)) AS net_generation,
       CAST(sum(gross) AS DECIMAL(24,2)) AS gross_generation,
       first(net ORDER BY seq) AS first_net
FROM (
    SELECT * FROM {{judged_production_feed}} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, fuel_id, prime_mover
                               ORDER BY seq) = 1
)
GROUP BY plant_id, report_month, fuel_id
