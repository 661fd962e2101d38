WITH facts AS (FROM production WHERE net_generation IS NOT NULL), active AS (
    SELECT g.*, report_month
    FROM {{available_generator_months}} JOIN generators g USING (plant_id, gen_id)
    WHERE g.nameplate_mw > 0
), receivers AS (
    SELECT f.*, gen_id, technology, ba_code, nameplate_mw, 'fuel' AS basis
    FROM facts f JOIN active USING (plant_id, report_month, fuel_id)
    UNION ALL
    SELECT f.*, gen_id, technology, ba_code, coalesce(nameplate_mw, 1),
           if(gen_id IS NULL, 'none', 'plant')
    FROM (FROM facts ANTI JOIN active USING (plant_id, report_month, fuel_id)) f
    LEFT JOIN active USING (plant_id, report_month)
)
SELECT plant_id, report_month, fuel_id, gen_id, technology, ba_code, basis,
       net_generation::DOUBLE * nameplate_mw
       / sum(nameplate_mw) OVER (PARTITION BY plant_id, report_month, fuel_id) AS net_generation
FROM receivers
