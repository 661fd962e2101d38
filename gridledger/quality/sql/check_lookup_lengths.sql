WITH lookups AS {{load_lookups}}, limits (rule, origin, max_length) AS (
    VALUES ('state_code', 'state code', 2), ('state_name', 'state description', 30),
           ('sector_code', 'sector code', 30), ('sector_name', 'sector description', 30),
           ('status_code', 'status code', 2), ('status_description', 'status description', 100),
           ('authority_code', 'balancing_authority_code code', 7),
           ('authority_name', 'balancing_authority_code description', 150),
           ('technology', 'technology code', 50), ('fuel_code', 'fuel_code', 4),
           ('fuel_description', 'fuel_description', 50), ('subcategory', 'subcategory', 20),
           ('category', 'category', 20), ('net_units', 'net_units', 30),
           ('gross_units', 'gross_units', 30)
), texts AS (
    SELECT facet || ' ' || name AS origin, value FROM (UNPIVOT lookups ON code, description)
    UNION ALL
    SELECT name, value
    FROM (UNPIVOT {{merge_fuel_lists}} ON fuel_code, fuel_description, subcategory, category)
    UNION ALL
    SELECT name, value FROM (UNPIVOT production ON net_units, gross_units)
)
SELECT rule, max_length, count(value) AS checked,
       count(*) FILTER (length(value) > max_length) AS violations, max(length(value))::INT AS longest
FROM limits LEFT JOIN texts USING (origin)
GROUP BY rule, max_length
