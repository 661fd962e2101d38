SELECT plant_id, CAST(report_month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', report_month, next_month) - 1 AS INTEGER) AS months
FROM (
    SELECT *, lead(report_month) OVER (PARTITION BY plant_id ORDER BY report_month) AS next_month
    FROM {{plant_months}} WHERE net IS NOT NULL
)
WHERE date_diff('month', report_month, next_month) > 1
