WITH lines AS (
    SELECT line_no, fuel_code, subcategory,
           first_value(category) OVER (PARTITION BY subcategory ORDER BY line_no) AS parent
    FROM fuel_taxonomy WHERE category IS NOT NULL AND subcategory IS NOT NULL
)
SELECT f.fuel_id, f.fuel_code, coalesce(l.subcategory, f.subcategory) AS subcategory,
       coalesce(l.parent, f.category) AS category, l.line_no IS NOT NULL AS listed
FROM fuels f
LEFT JOIN lines l ON strip_accents(lower(l.fuel_code)) = strip_accents(lower(f.fuel_code))
QUALIFY row_number() OVER (PARTITION BY f.fuel_id ORDER BY l.line_no DESC) = 1
