SELECT m.plant_id, report_month, net AS net_generation,
       CASE WHEN count(i.plant_id) = 0 THEN 'no_history'
            WHEN bool_or(report_month BETWEEN start_month AND end_month) THEN 'out_of_service'
            ELSE 'not_covered' END AS reason
FROM {{plant_months}} m LEFT JOIN status_intervals i ON i.plant_id = m.plant_id
WHERE net > 0
GROUP BY m.plant_id, report_month, net
HAVING count(*) FILTER (status IN ('OP', 'SB')
       AND report_month BETWEEN start_month AND end_month) = 0
