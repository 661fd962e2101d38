SELECT plant_id, gen_id, entity_id, min(report_month) AS start_month,
       max(report_month) AS end_month,
       count(*) AS snapshots
FROM (
    SELECT *, rank() OVER (PARTITION BY plant_id, gen_id ORDER BY report_month)
            - rank() OVER (PARTITION BY plant_id, gen_id, entity_id ORDER BY report_month) AS run
    FROM {{monthly_snapshots}}
)
GROUP BY plant_id, gen_id, entity_id, run
