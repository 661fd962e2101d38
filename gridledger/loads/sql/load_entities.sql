SELECT entity_id, entity_name, sector_code, false AS is_new FROM entities
UNION ALL
SELECT entity_id, entity_name, sector_code, true
FROM {{first_snapshots}} ANTI JOIN entities USING (entity_id)
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY plant_id, report_month, seq) = 1
