-- The lines are tried one by one, as a database with unique keys would.
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT line_no, plant_id, plant_name, strip_accents(lower(plant_name)) AS name_key,
           row_number() OVER (ORDER BY line_no) AS turn
    FROM {{read_plant_atlas}} a ANTI JOIN plants USING (plant_id)
    WHERE plant_id IS NOT NULL AND NOT EXISTS (
        FROM plants p WHERE strip_accents(lower(p.plant_name)) = strip_accents(lower(a.plant_name)))
), tried AS (
    SELECT 0::BIGINT AS turn, false AS kept, []::BIGINT[] AS ids, []::VARCHAR[] AS names
    UNION ALL
    SELECT turn, free, if(free, list_append(ids, plant_id), ids),
           if(free, list_append(names, name_key), names)
    FROM (
        SELECT o.*, t.ids, t.names,
               NOT list_contains(t.ids, o.plant_id)
               AND (o.name_key IS NULL OR NOT list_contains(t.names, o.name_key)) AS free
        FROM tried t JOIN offered o ON o.turn = t.turn + 1
    )
)
SELECT line_no, plant_id, plant_name FROM offered JOIN tried USING (turn) WHERE kept
