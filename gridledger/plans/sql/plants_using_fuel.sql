SELECT plant_id, plant_name, county_name, state
FROM production JOIN plants USING (plant_id) JOIN fuels USING (fuel_id)
WHERE fuel_code = 'OOG'
