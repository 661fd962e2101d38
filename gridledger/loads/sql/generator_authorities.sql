SELECT plant_id, gen_id, ba_code FROM {{new_generator_rows}}
