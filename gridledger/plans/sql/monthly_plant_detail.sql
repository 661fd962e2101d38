SELECT report_month, state, county_name, plant_name, longitude, latitude, subcategory,
       net_generation
FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
WHERE subcategory <> 'Storage'
ORDER BY report_month
