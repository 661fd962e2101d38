SELECT 2021 AS year, subcategory, CAST(coalesce(capacity_mw, 0) AS DECIMAL(16,2)) AS capacity_mw
FROM (SELECT DISTINCT subcategory FROM fuels WHERE subcategory IS NOT NULL)
LEFT JOIN (FROM {{capacity_by_month}} WHERE report_month = DATE '2021-12-01') USING (subcategory)
