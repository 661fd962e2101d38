WITH candidates AS (
    SELECT r.plant_id, r.report_month, f.fuel_id, r.seq, r.gross
    FROM {{typed_production_feed}} r
    JOIN fuels f ON strip_accents(lower(f.fuel_code)) = strip_accents(lower(r.fuel_code))
    WHERE r.fuel_code <> 'ALL' AND (r.gross_generation IS NULL OR r.gross IS NOT NULL)
)
SELECT plant_id, report_month, fuel_id, net_generation, p.gross_generation AS old_gross,
       if(seq IS NULL, p.gross_generation, gross) AS gross_generation, seq IS NOT NULL AS restated
FROM production p LEFT JOIN candidates USING (plant_id, report_month, fuel_id)
WHERE plant_id IN {{clipped_plants}}
QUALIFY row_number() OVER (PARTITION BY plant_id, report_month, fuel_id ORDER BY seq DESC) = 1
