-- Each feed's listed plants, as first named.
SELECT if(facet = 'plantid', 'generator', 'production') AS feed,
       TRY_CAST(code AS BIGINT) AS plant_id, description AS plant_name
FROM {{read_list_responses}}
WHERE facet IN ('plantid', 'plantCode')
  AND regexp_full_match(code, '[0-9]+') AND TRY_CAST(code AS BIGINT) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facet, TRY_CAST(code AS BIGINT)
                           ORDER BY response_id, record_no) = 1
