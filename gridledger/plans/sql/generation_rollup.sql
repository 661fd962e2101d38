SELECT year,
       CASE grouping(state, county_name) WHEN 0 THEN 'county' WHEN 1 THEN 'state'
            ELSE 'all' END AS place_level,
       CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'all' END AS fuel_level,
       state, county_name, category, subcategory,
       CAST(sum(net_generation) AS DECIMAL(24,2)) AS net_generation,
       count(DISTINCT plant_id) AS plants
FROM (
    SELECT CAST(year(report_month) AS INTEGER) AS year, plant_id, state, county_name,
           net_generation,
           coalesce(category, 'Unclassified') AS category,
           coalesce(subcategory, 'Unclassified') AS subcategory
    FROM production JOIN plants USING (plant_id) LEFT JOIN fuels USING (fuel_id)
)
GROUP BY year, ROLLUP (state, county_name), ROLLUP (category, subcategory)
