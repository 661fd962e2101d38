SELECT seq, plant_id, report_month, gen_id, status, plant_name, state, county, entity_id,
       entity_name, sector_code, technology, fuel_code, ba_code, started AS operating_month,
       nameplate AS nameplate_mw, summer AS summer_mw, winter AS winter_mw
FROM {{typed_generator_feed}}
