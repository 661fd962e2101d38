WITH sizes (unit, mwh) AS (
    VALUES ('kilowatthours', 0.001), ('kwh', 0.001), ('megawatthours', 1.0), ('mwh', 1.0),
           ('gigawatthours', 1000.0), ('gwh', 1000.0)
), scaled AS (
    SELECT p.*, n.mwh AS net_size, g.mwh AS gross_size,
           round(CAST(net_generation AS DECIMAL(24,2)) * n.mwh, 2) AS net,
           round(CAST(gross_generation AS DECIMAL(24,2)) * g.mwh, 2) AS gross
    FROM production p
    LEFT JOIN sizes n ON n.unit = trim(strip_accents(lower(net_units)))
    LEFT JOIN sizes g ON g.unit = trim(strip_accents(lower(gross_units)))
), checked AS (
    SELECT *, net_size IS NOT NULL AND coalesce(abs(net), 0) < 1e12 AS net_fits,
           gross_size IS NOT NULL AND coalesce(abs(gross), 0) < 1e12 AS gross_fits
    FROM scaled
)
SELECT plant_id, report_month, fuel_id,
       CAST(if(net_fits, net, net_generation) AS DECIMAL(14,2)) AS net_generation,
       CAST(if(gross_fits, gross, gross_generation) AS DECIMAL(14,2)) AS gross_generation,
       if(net_fits, 'megawatthours', net_units) AS net_units,
       if(gross_fits, 'megawatthours', gross_units) AS gross_units
FROM checked
EXCEPT
FROM production
