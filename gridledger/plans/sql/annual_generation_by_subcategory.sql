SELECT subcategory, CAST(year(report_month) AS INTEGER) AS year,
       CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation
FROM {{monthly_generation_by_subcategory}}
GROUP BY 1, 2
