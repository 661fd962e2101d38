SELECT CAST(year(report_month) AS INTEGER) AS year, count(*) AS facts,
       max(report_month) AS last_month
FROM production GROUP BY 1
