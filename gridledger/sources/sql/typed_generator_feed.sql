-- The generator feed with typed values beside the written ones.
SELECT *,
       CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(period || '-01' AS DATE) END AS report_month,
       CASE WHEN regexp_full_match(operating_month, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(operating_month || '-01' AS DATE) END AS started,
       CASE WHEN regexp_full_match(nameplate_mw,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(nameplate_mw) AS DECIMAL(6,2)) END AS nameplate,
       CASE WHEN regexp_full_match(summer_mw,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(summer_mw) AS DECIMAL(6,2)) END AS summer,
       CASE WHEN regexp_full_match(winter_mw,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(winter_mw) AS DECIMAL(6,2)) END AS winter
FROM generator_feed
