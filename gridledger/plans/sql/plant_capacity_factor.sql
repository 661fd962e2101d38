SELECT *, net_generation / possible_mwh AS capacity_factor
FROM (
    SELECT plant_id, CAST(year(report_month) AS INTEGER) AS year, count(*) AS months,
           CAST(sum(net) AS DECIMAL(24,2)) AS net_generation,
           CAST(sum(mw * date_diff('hour', report_month, report_month + INTERVAL 1 MONTH))
                AS DECIMAL(24,2)) AS possible_mwh
    FROM {{plant_months}}
    JOIN (
        SELECT plant_id, report_month, sum(nameplate_mw) AS mw
        FROM {{available_generator_months}} GROUP BY ALL
    ) USING (plant_id, report_month)
    WHERE net IS NOT NULL AND mw > 0
    GROUP BY 1, 2
)
