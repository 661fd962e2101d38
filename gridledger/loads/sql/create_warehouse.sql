SELECT 'production' AS table_name, CAST(year(report_month) AS INTEGER) AS year,
       count(*) AS row_count, CAST(sum(net_generation) AS DECIMAL(24,2)) AS total
FROM production GROUP BY 2
UNION ALL SELECT 'generators', NULL, count(*), CAST(sum(nameplate_mw) AS DECIMAL(24,2))
          FROM generators
UNION ALL SELECT 'fuels', NULL, count(*), NULL FROM fuels
UNION ALL SELECT 'entities', NULL, count(*), NULL FROM entities
UNION ALL SELECT 'plants', NULL, count(*), NULL FROM plants
UNION ALL SELECT 'status_intervals', NULL, count(*), NULL FROM status_intervals
