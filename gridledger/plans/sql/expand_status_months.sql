SELECT plant_id, gen_id, report_month,
       first(status ORDER BY start_month DESC, end_month DESC, status NULLS LAST) AS status,
       count(*) AS covering
FROM {{interval_months}}
GROUP BY plant_id, gen_id, report_month
