WITH months AS (
    SELECT plant_id, gen_id, status, report_month,
           count(*) FILTER (report_month = start_month) AS starting
    FROM {{interval_months}} GROUP BY ALL
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY plant_id, gen_id, report_month) > 1 AS shared,
           year(report_month) * 12 + month(report_month)
           - row_number() OVER (PARTITION BY plant_id, gen_id, status ORDER BY report_month) AS run
    FROM months
)
SELECT plant_id, gen_id, status, min(report_month) AS start_month, max(report_month) AS end_month,
       CAST(sum(starting) AS BIGINT) AS merged, bool_or(shared) AS contradicted
FROM marked GROUP BY plant_id, gen_id, status, run
