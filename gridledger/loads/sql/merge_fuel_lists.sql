SELECT fuel_id, fuel_code, fuel_description, subcategory, category, false AS is_new FROM fuels
UNION ALL
SELECT (SELECT coalesce(max(fuel_id), 0) FROM fuels) + row_number() OVER (ORDER BY seq),
       code, description, NULL, NULL, true
FROM (
    SELECT * FROM facet_values
    WHERE facet = 'fuel2002' AND code IS NOT NULL
      AND strip_accents(lower(code)) NOT IN (SELECT strip_accents(lower(fuel_code)) FROM fuels)
    QUALIFY seq = min(seq) OVER (PARTITION BY strip_accents(lower(code)))
)
