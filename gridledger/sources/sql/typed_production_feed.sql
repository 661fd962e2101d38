-- The production feed with typed values beside the written ones.
SELECT *,
       CASE WHEN regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN CAST(period || '-01' AS DATE) END AS report_month,
       CASE WHEN regexp_full_match(net_generation,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(net_generation) AS DECIMAL(14,2)) END AS net,
       CASE WHEN regexp_full_match(gross_generation,
              ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(gross_generation) AS DECIMAL(14,2)) END AS gross
FROM production_feed
