SELECT subcategory, count(*) AS generators,
       count(*) FILTER (g.entity_id IS DISTINCT FROM v.entity_id) AS other_owner,
       count(*) FILTER (lower(strip_accents(f.fuel_code))
                        IS DISTINCT FROM lower(strip_accents(v.fuel_code))) AS other_fuel,
       count(*) FILTER (g.nameplate_mw IS DISTINCT FROM v.nameplate_mw) AS other_rating,
       CAST(sum(coalesce(g.nameplate_mw, 0)) AS DECIMAL(16,2)) AS stored_mw,
       CAST(sum(coalesce(v.nameplate_mw, 0)) AS DECIMAL(16,2)) AS reported_mw
FROM {{available_generators}} g
JOIN {{generator_history}} v USING (plant_id, gen_id)
JOIN fuels f USING (fuel_id)
WHERE subcategory IS NOT NULL AND DATE '2021-12-01' BETWEEN start_month AND end_month
GROUP BY subcategory
