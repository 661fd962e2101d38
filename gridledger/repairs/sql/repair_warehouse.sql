WITH plausible AS (
    FROM plant_atlas ANTI JOIN {{implausible_coordinates}} USING (line_no)
), coordinates AS (
    WITH plant_atlas AS (FROM plausible) FROM {{attach_coordinates}}
), converted AS {{convert_generation_units}}, in_megawatt_hours AS (
    FROM converted UNION ALL FROM production ANTI JOIN converted USING (plant_id, report_month, fuel_id)
), restated AS (
    WITH production AS (FROM in_megawatt_hours) FROM {{restate_gross_generation}}
), repaired AS (
    SELECT p.* REPLACE (if(r.restated, r.gross_generation, p.gross_generation) AS gross_generation)
    FROM in_megawatt_hours p LEFT JOIN restated r USING (plant_id, report_month, fuel_id)
), changed AS (
    SELECT plant_id, count(*) AS n FROM (FROM repaired EXCEPT FROM production) GROUP BY ALL
), totals AS (
    SELECT plant_id, count(*) AS n, sum(net_generation) AS net, sum(gross_generation) AS gross
    FROM repaired GROUP BY ALL
), runs AS (SELECT plant_id, count(*) AS n FROM {{compact_status_intervals}} GROUP BY ALL)
SELECT plant_id, state, county_name, c.latitude, c.longitude, coalesce(runs.n, 0) AS intervals,
       coalesce(totals.n, 0) AS facts, coalesce(changed.n, 0) AS changed_facts,
       net::DECIMAL(24,2) AS net_generation, gross::DECIMAL(24,2) AS gross_generation
FROM {{repair_plant_locations}} JOIN coordinates c USING (plant_id)
LEFT JOIN runs USING (plant_id) LEFT JOIN totals USING (plant_id) LEFT JOIN changed USING (plant_id)
