SELECT plant_id, report_month, net AS net_generation,
       CAST(possible AS DECIMAL(24,2)) AS possible_mwh
FROM {{plant_months}}
JOIN (
    SELECT plant_id, report_month,
           sum(nameplate_mw * date_diff('hour', report_month, report_month + INTERVAL 1 MONTH))
           AS possible
    FROM {{available_generator_months}} GROUP BY plant_id, report_month
) USING (plant_id, report_month)
WHERE possible > 0 AND 10 * net > 11 * possible
