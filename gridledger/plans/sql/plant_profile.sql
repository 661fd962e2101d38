SELECT plant_id, plant_name, state, coalesce(units, 0) AS generators,
       CAST(mw AS DECIMAL(16,2)) AS capacity_mw, technologies, fuel_codes, first_month, last_month,
       CAST(net AS DECIMAL(24,2)) AS net_generation
FROM plants
LEFT JOIN (
    SELECT plant_id, count(*) AS units, sum(nameplate_mw) AS mw,
           string_agg(DISTINCT technology, ', ' ORDER BY technology) AS technologies
    FROM generators GROUP BY plant_id
) USING (plant_id)
LEFT JOIN (
    SELECT plant_id, string_agg(DISTINCT fuel_code, ', ' ORDER BY fuel_code) AS fuel_codes,
           min(report_month) AS first_month, max(report_month) AS last_month,
           sum(net_generation) AS net
    FROM production LEFT JOIN fuels USING (fuel_id) GROUP BY plant_id
) USING (plant_id)
