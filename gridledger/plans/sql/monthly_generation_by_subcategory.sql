SELECT report_month, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation, subcategory
FROM production JOIN fuels USING (fuel_id)
WHERE subcategory <> 'Storage'
GROUP BY report_month, subcategory
