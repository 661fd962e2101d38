SELECT entity_id AS "Owner Id", entity_name AS "Owner Name", sector_name AS "Sector" FROM entities
