SELECT plant_id, report_month, net AS net_generation FROM {{plant_months}}
QUALIFY net = max(net) OVER (PARTITION BY plant_id)
