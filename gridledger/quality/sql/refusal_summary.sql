WITH merged AS {{merge_fuel_lists}}, refused AS (
    SELECT 'generator_feed' AS source, seq, reason,
           CASE reason WHEN 'bad_period' THEN period WHEN 'unknown_state' THEN state
                WHEN 'unknown_technology' THEN technology WHEN 'unknown_sector' THEN sector_code
                WHEN 'unknown_status' THEN status WHEN 'unknown_fuel' THEN fuel_code
                WHEN 'bad_operating_month' THEN operating_month
                WHEN 'bad_capacity' THEN coalesce(if(nameplate IS NULL, nameplate_mw, NULL),
                                                  if(summer IS NULL, summer_mw, NULL), winter_mw)
           END AS bad_value
    FROM {{judged_generator_feed}}
    UNION
    SELECT 'production_feed', seq, reason,
           CASE reason WHEN 'bad_period' THEN period WHEN 'unknown_fuel' THEN fuel_code
                WHEN 'bad_net' THEN net_generation WHEN 'bad_gross' THEN gross_generation END
    FROM (WITH fuels AS (FROM merged) FROM {{judged_production_feed}})
)
SELECT source, reason, CAST(sum(n) AS BIGINT) AS records,
       first(bad_value ORDER BY n DESC, bad_value NULLS FIRST) AS commonest_value,
       max(n) AS commonest_records
FROM (SELECT * EXCLUDE (seq), count(*) AS n FROM refused WHERE reason IS NOT NULL GROUP BY ALL)
GROUP BY source, reason
