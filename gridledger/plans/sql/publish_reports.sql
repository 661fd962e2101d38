SELECT 'unit_audit' AS report, count(*) AS row_count FROM {{unit_audit}}
UNION ALL SELECT 'generation_by_state', count(*) FROM {{generation_by_state}}
UNION ALL SELECT 'primary_fuel_by_state', count(*) FROM {{primary_fuel_by_state}}
UNION ALL SELECT 'plants_using_fuel', count(*) FROM {{plants_using_fuel}}
UNION ALL SELECT 'monthly_plant_detail', count(*) FROM {{monthly_plant_detail}}
UNION ALL SELECT 'generation_by_state_subcategory', count(*)
          FROM {{generation_by_state_subcategory}}
UNION ALL SELECT 'state_fuel_matrix', count(DISTINCT state) FROM {{state_fuel_matrix}}
UNION ALL SELECT 'generation_by_county', count(*) FROM {{generation_by_county}}
UNION ALL SELECT 'monthly_generation_by_subcategory', count(*)
          FROM {{monthly_generation_by_subcategory}}
UNION ALL SELECT 'annual_generation_by_subcategory', count(*)
          FROM {{annual_generation_by_subcategory}}
UNION ALL SELECT 'generators_by_start_year', count(*) FROM {{generators_by_start_year}}
UNION ALL SELECT 'capacity_by_entity', count(*) FROM {{capacity_by_entity}}
UNION ALL SELECT 'top_plants_by_capacity', count(*) FROM {{top_plants_by_capacity}}
UNION ALL SELECT 'capacity_by_subcategory', count(*) FROM {{capacity_by_subcategory}}
