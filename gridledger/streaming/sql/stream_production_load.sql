SELECT plant_id, report_month, fuel_id, seq, net AS net_generation, gross AS gross_generation,
       net_units, gross_units
FROM {{judged_production_feed}} WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, fuel_id ORDER BY seq) = 1
