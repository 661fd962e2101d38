SELECT plant_id,
       concat_ws(' / ', nullif(trim(plant_name, ' '), ''), nullif(trim(county_name, ' '), ''),
                 nullif(trim(state, ' '), '')) AS label
FROM plants
