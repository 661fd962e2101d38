SELECT * REPLACE (
       CASE WHEN regexp_full_match(entity_id,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(entity_id) AS BIGINT) END AS entity_id)
FROM (
    SELECT seq, response_id, record_no, plant_id,
           item ->> 'period' AS period,
           item ->> 'generatorid' AS gen_id,
           item ->> 'status' AS status,
           item ->> 'plantName' AS plant_name,
           item ->> 'stateid' AS state,
           item ->> 'county' AS county,
           item ->> 'entityid' AS entity_id,
           item ->> 'entityName' AS entity_name,
           item ->> 'sector' AS sector_code,
           item ->> 'technology' AS technology,
           item ->> 'energy_source_code' AS fuel_code,
           item ->> 'balancing_authority_code' AS ba_code,
           item ->> 'operating-year-month' AS operating_month,
           item ->> 'nameplate-capacity-mw' AS nameplate_mw,
           item ->> 'net-summer-capacity-mw' AS summer_mw,
           item ->> 'net-winter-capacity-mw' AS winter_mw
    FROM {{response_records}} WHERE endpoint = 'generator'
)
