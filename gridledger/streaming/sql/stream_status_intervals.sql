SELECT plant_id, gen_id, min(report_month) AS start_month, max(report_month) AS end_month, status,
       count(*) AS snapshots
FROM (
    SELECT *, row_number() OVER (PARTITION BY plant_id, gen_id ORDER BY report_month)
            - row_number() OVER (PARTITION BY plant_id, gen_id, status ORDER BY report_month) AS run
    FROM {{monthly_snapshots}}
)
GROUP BY plant_id, gen_id, status, run
