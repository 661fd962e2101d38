SELECT CAST(year(operating_month) AS INTEGER) AS year, count(*) AS generators
FROM generators GROUP BY 1 ORDER BY 1 NULLS FIRST
