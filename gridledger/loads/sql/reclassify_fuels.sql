WITH lines AS (
    SELECT line_no, fuel_id, subcategory,
           first_value(category) OVER (PARTITION BY subcategory ORDER BY line_no) AS parent
    FROM fuel_taxonomy WHERE category <> '' AND subcategory <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY fuel_id)
)
SELECT year(report_month)::INT AS year, f.category AS old_category, f.subcategory AS old_subcategory,
       coalesce(parent, f.category) AS new_category,
       coalesce(l.subcategory, f.subcategory) AS new_subcategory, count(DISTINCT fuel_id) AS fuels,
       count(*) AS facts, sum(net_generation)::DECIMAL(24,2) AS net_generation
FROM production JOIN fuels f USING (fuel_id) LEFT JOIN lines l USING (fuel_id)
GROUP BY ALL
