-- The fuels that a new warehouse starts with.
SELECT lookup_id AS fuel_id, code AS fuel_code, description AS fuel_description,
       NULL::VARCHAR AS subcategory, NULL::VARCHAR AS category
FROM {{load_lookups}} WHERE facet = 'energy_source_code'
