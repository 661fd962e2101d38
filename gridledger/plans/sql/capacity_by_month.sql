SELECT report_month, subcategory, count(*) AS generators,
       CAST(sum(coalesce(nameplate_mw, 0)) AS DECIMAL(16,2)) AS capacity_mw
FROM (SELECT DISTINCT plant_id, gen_id, report_month FROM {{interval_months}} WHERE status = 'OP')
JOIN generators USING (plant_id, gen_id) JOIN fuels USING (fuel_id)
WHERE subcategory IS NOT NULL
GROUP BY report_month, subcategory
