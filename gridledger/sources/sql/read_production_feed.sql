SELECT seq, plant_id, report_month, state, fuel_code, prime_mover, net AS net_generation,
       gross AS gross_generation, net_units, gross_units
FROM {{typed_production_feed}}
