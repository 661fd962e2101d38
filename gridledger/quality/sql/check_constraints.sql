WITH codes AS (SELECT facet, code FROM facet_values WHERE code IS NOT NULL)
SELECT 'plant_key' AS rule, count(plant_id) - count(DISTINCT plant_id) AS violations FROM plants
UNION ALL SELECT 'entity_key', count(entity_id) - count(DISTINCT entity_id) FROM entities
UNION ALL SELECT 'fuel_key', count(fuel_id) - count(DISTINCT fuel_id) FROM fuels
UNION ALL SELECT 'generator_key', count(*) - count(DISTINCT (plant_id, gen_id)) FROM generators
UNION ALL SELECT 'production_key', count(*) - count(DISTINCT (plant_id, report_month, fuel_id))
    FROM production
UNION ALL SELECT 'interval_key', count(*) - count(DISTINCT i)
    FROM status_intervals i WHERE status IS NOT NULL
UNION ALL SELECT 'fuel_code_unique',
    count(fuel_code) - count(DISTINCT strip_accents(lower(fuel_code))) FROM fuels
UNION ALL SELECT 'entity_name_unique',
    count(entity_name) - count(DISTINCT strip_accents(lower(entity_name))) FROM entities
UNION ALL SELECT 'production_plant', count(plant_id) FROM production
       ANTI JOIN plants USING (plant_id)
UNION ALL SELECT 'production_fuel', count(fuel_id) FROM production ANTI JOIN fuels USING (fuel_id)
UNION ALL SELECT 'generator_plant', count(plant_id) FROM generators
       ANTI JOIN plants USING (plant_id)
UNION ALL SELECT 'generator_entity', count(entity_id)
    FROM generators ANTI JOIN entities USING (entity_id)
UNION ALL SELECT 'generator_fuel', count(fuel_id) FROM generators ANTI JOIN fuels USING (fuel_id)
UNION ALL SELECT 'interval_generator', count(*)
    FROM status_intervals ANTI JOIN generators USING (plant_id, gen_id)
UNION ALL SELECT 'plant_state', count(state)
    FROM plants ANTI JOIN codes ON facet = 'state' AND code = state
UNION ALL SELECT 'entity_sector', count(sector_code)
    FROM entities ANTI JOIN codes ON facet = 'sector' AND code = sector_code
UNION ALL SELECT 'generator_technology', count(technology)
    FROM generators ANTI JOIN codes ON facet = 'technology' AND code = technology
UNION ALL SELECT 'interval_status', count(status)
    FROM status_intervals ANTI JOIN codes ON facet = 'status' AND code = status
UNION ALL SELECT 'generator_authority', count(nullif(ba_code, 'UNKNOWN'))
    FROM generators ANTI JOIN codes ON facet = 'balancing_authority_code' AND code = ba_code
UNION ALL SELECT 'plant_name_length', count(*) FROM plants WHERE length(plant_name) > 100
UNION ALL SELECT 'county_name_length', count(*) FROM plants WHERE length(county_name) > 50
UNION ALL SELECT 'entity_name_length', count(*) FROM entities WHERE length(entity_name) > 80
UNION ALL SELECT 'gen_id_length', count(*) FROM generators WHERE length(gen_id) > 6
