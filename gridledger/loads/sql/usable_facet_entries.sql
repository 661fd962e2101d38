SELECT facet, code, CASE WHEN facet <> 'technology' THEN description END AS description
FROM (
    SELECT facet, code, description FROM facet_values
    UNION ALL
    SELECT facet, code, description FROM {{read_list_responses}}
) entries
WHERE code IS NOT NULL AND (entries.description IS NOT NULL OR facet = 'technology')
