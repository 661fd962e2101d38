SELECT line_no, fuel_id, fuel_code, fuel_description, category, subcategory,
       (SELECT count(*) FROM production JOIN fuels f USING (fuel_id)
        WHERE strip_accents(lower(f.fuel_code)) = strip_accents(lower(t.fuel_code))) AS facts
FROM fuel_taxonomy t
