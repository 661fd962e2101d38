SELECT *, CAST(year(report_month) AS INTEGER) AS year FROM production
