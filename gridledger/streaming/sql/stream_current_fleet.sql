SELECT plant_id, gen_id, min(report_month) OVER (PARTITION BY plant_id, gen_id) AS first_month,
       report_month AS last_month, status, entity_id, nameplate AS nameplate_mw
FROM {{monthly_snapshots}}
QUALIFY report_month = max(report_month) OVER (PARTITION BY plant_id, gen_id)
