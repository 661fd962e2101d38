SELECT plant_id, report_month, fuel_id, net_generation, state, county_name, category, subcategory,
       fuel_code
FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
WHERE subcategory IS NOT NULL
