-- The candidates are tried one by one, as a database with unique keys would.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT entity_id, entity_name, plant_id, strip_accents(lower(entity_name)) AS name_key,
           EXISTS (FROM entities e WHERE strip_accents(lower(e.entity_name))
                                       = strip_accents(lower(s.entity_name))) AS name_stored,
           row_number() OVER (ORDER BY plant_id, report_month, seq) AS turn
    FROM {{first_snapshots}} s ANTI JOIN entities USING (entity_id)
    WHERE entity_id IS NOT NULL
), tried AS (
    SELECT 0::BIGINT AS turn, false AS accepted, []::BIGINT[] AS ids, []::VARCHAR[] AS names
    UNION ALL
    SELECT turn, free, if(free, list_append(ids, entity_id), ids),
           if(free, list_append(names, name_key), names)
    FROM (
        SELECT o.*, t.ids, t.names,
               NOT o.name_stored AND NOT list_contains(t.ids, o.entity_id)
               AND (o.name_key IS NULL OR NOT list_contains(t.names, o.name_key)) AS free
        FROM tried t JOIN offered o ON o.turn = t.turn + 1
    )
)
SELECT entity_id, entity_name, plant_id, accepted
FROM offered JOIN tried USING (turn)
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY accepted DESC, turn) = 1
