SELECT plant_id, report_month, fuel_id, net_generation,
       CASE sign(net_generation) WHEN 1 THEN 'generating' WHEN -1 THEN 'consuming'
                                 WHEN 0 THEN 'idle' ELSE 'unreported' END AS direction
FROM production
