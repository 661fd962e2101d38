-- What each generator of the feed would be stored as.
WITH snapshots AS (
    SELECT *, first_value(state) OVER (PARTITION BY plant_id ORDER BY report_month, seq) AS home
    FROM {{judged_generator_feed}} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, gen_id ORDER BY report_month, seq) = 1
)
SELECT plant_id, gen_id, entity_id,
       (SELECT arg_min(code, v.seq) FROM facet_values v WHERE facet = 'technology'
        AND strip_accents(lower(code)) = strip_accents(lower(s.technology))) AS technology,
       fuel_id,
       coalesce((SELECT arg_min(code, v.seq) FROM facet_values v
                 WHERE facet = 'balancing_authority_code'
                   AND strip_accents(lower(code)) = strip_accents(lower(s.ba_code))),
                if(strip_accents(lower(home)) = 'hi', 'HECO', 'UNKNOWN')) AS ba_code,
       nameplate AS nameplate_mw, summer AS summer_mw, winter AS winter_mw,
       started AS operating_month
FROM snapshots s
