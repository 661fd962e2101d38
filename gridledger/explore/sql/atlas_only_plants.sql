SELECT line_no, plant_id, plant_name FROM {{read_plant_atlas}} ANTI JOIN plants USING (plant_id)
WHERE plant_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY plant_id)
