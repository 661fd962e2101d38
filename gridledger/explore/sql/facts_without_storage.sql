SELECT plant_id, report_month, fuel_id, net_generation
FROM production WHERE fuel_id IN (SELECT fuel_id FROM fuels WHERE subcategory <> 'Storage')
