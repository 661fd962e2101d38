-- The entries are tried one by one, as a database with unique keys would.
WITH RECURSIVE offered AS (
    SELECT *, strip_accents(lower(code)) AS code_key,
           CASE WHEN facet = 'state' THEN strip_accents(lower(description)) END AS name_key,
           row_number() OVER (PARTITION BY facet ORDER BY seq) AS turn
    FROM facet_values
    WHERE facet IN ('state', 'technology', 'energy_source_code', 'sector', 'status',
                    'balancing_authority_code')
      AND code IS NOT NULL AND (description IS NOT NULL OR facet = 'technology')
), tried AS (
    SELECT DISTINCT facet, 0::BIGINT AS turn, false AS kept, []::VARCHAR[] AS codes,
           []::VARCHAR[] AS names
    FROM offered
    UNION ALL
    SELECT facet, turn, free, if(free, list_append(codes, code_key), codes),
           if(free, list_append(names, name_key), names)
    FROM (
        SELECT o.*, t.codes, t.names,
               NOT list_contains(t.codes, o.code_key)
               AND (o.name_key IS NULL OR NOT list_contains(t.names, o.name_key)) AS free
        FROM tried t JOIN offered o ON o.facet = t.facet AND o.turn = t.turn + 1
    )
)
SELECT facet, code, CASE WHEN facet <> 'technology' THEN description END AS description,
       len(codes) AS lookup_id
FROM offered JOIN tried USING (facet, turn)
WHERE kept
