WITH monthly AS (
    SELECT plant_id, gen_id, report_month, entity_id, upper(fuel_code) AS fuel_code, nameplate
    FROM {{typed_generator_feed}}
    WHERE report_month IS NOT NULL AND gen_id IS NOT NULL
      AND (nameplate_mw IS NULL OR nameplate IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY plant_id, gen_id, report_month ORDER BY seq) = 1
), versions AS (
    SELECT * EXCLUDE (report_month),
           min(report_month) AS start_month, max(report_month) AS end_month
    FROM (
        SELECT *, row_number() OVER (PARTITION BY plant_id, gen_id ORDER BY report_month)
                - row_number() OVER (PARTITION BY plant_id, gen_id, entity_id, fuel_code, nameplate
                                     ORDER BY report_month) AS run
        FROM monthly
    )
    GROUP BY ALL
)
SELECT plant_id, gen_id,
       CAST(rank() OVER (PARTITION BY plant_id, gen_id ORDER BY start_month) AS INTEGER)
           AS version_no,
       start_month, end_month, entity_id, fuel_code, nameplate AS nameplate_mw,
       end_month = max(end_month) OVER (PARTITION BY plant_id, gen_id) AS is_latest
FROM versions
