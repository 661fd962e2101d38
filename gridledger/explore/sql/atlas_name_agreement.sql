SELECT line_no, plant_id, a.plant_name, p.plant_name AS stored_name,
       strip_accents(lower(a.plant_name)) = strip_accents(lower(p.plant_name)) AS agrees
FROM {{read_plant_atlas}} a JOIN plants p USING (plant_id)
