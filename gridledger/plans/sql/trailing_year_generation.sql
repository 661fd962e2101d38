WITH months AS {{plant_months}}
SELECT m.plant_id, m.report_month, m.net AS net_generation,
       CAST(sum(e.net) FILTER (e.report_month > m.report_month - INTERVAL 1 YEAR) AS DECIMAL(24,2))
           AS trailing_generation,
       count(e.net) FILTER (e.report_month > m.report_month - INTERVAL 1 YEAR) AS trailing_months,
       max(e.net) FILTER (e.report_month = m.report_month - INTERVAL 1 YEAR) AS year_ago_generation
FROM months m
JOIN months e ON e.plant_id = m.plant_id
             AND e.report_month BETWEEN m.report_month - INTERVAL 1 YEAR AND m.report_month
GROUP BY 1, 2, 3
