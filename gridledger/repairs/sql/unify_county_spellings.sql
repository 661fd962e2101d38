WITH spellings AS {{county_spelling_groups}}
SELECT p.plant_id, p.state, usual.county_name, p.county_name AS old_county
FROM plants p
JOIN spellings own ON own.state = p.state AND own.county_name = p.county_name
JOIN spellings usual ON usual.state = p.state AND usual.county_name = own.proposed_name
WHERE usual.plants >= 2 * own.plants
