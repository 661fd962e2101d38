SELECT plant_id, report_month, fuel_id, net_generation
FROM production WHERE year(report_month) = 2021
