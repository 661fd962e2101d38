WITH fleet AS (
    SELECT subcategory, operating_month, coalesce(nameplate_mw, 0) AS mw,
           (SELECT max(end_month) FROM status_intervals i
            WHERE i.plant_id = g.plant_id AND i.gen_id = g.gen_id) AS last_month
    FROM generators g JOIN fuels USING (fuel_id)
    WHERE operating_month IS NOT NULL AND subcategory IS NOT NULL
), additions AS (
    SELECT subcategory, year(operating_month) AS year, count(*) AS units, sum(mw) AS mw
    FROM fleet GROUP BY 1, 2
), retirements AS (
    SELECT subcategory, year(last_month) AS year, count(*) AS units, sum(mw) AS mw
    FROM fleet WHERE last_month < (SELECT max(end_month) FROM status_intervals) GROUP BY 1, 2
)
SELECT subcategory, CAST(year AS INTEGER) AS year,
       coalesce(a.units, 0) AS added, coalesce(r.units, 0) AS retired,
       CAST(coalesce(a.mw, 0) AS DECIMAL(16,2)) AS added_mw,
       CAST(coalesce(r.mw, 0) AS DECIMAL(16,2)) AS retired_mw,
       CAST(sum(coalesce(a.mw, 0) - coalesce(r.mw, 0)) OVER (PARTITION BY subcategory ORDER BY year)
            AS DECIMAL(16,2)) AS balance_mw
FROM additions a FULL JOIN retirements r USING (subcategory, year)
