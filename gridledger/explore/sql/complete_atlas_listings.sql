SELECT line_no, plant_id, county, state_name FROM {{read_plant_atlas}}
WHERE plant_id IS NOT NULL
QUALIFY NOT bool_or(county IS NULL OR state_name IS NULL) OVER (PARTITION BY plant_id)
