WITH merged AS {{merge_fuel_lists}}, refused AS (
    SELECT DISTINCT seq, reason AS first_reason FROM {{judged_production_feed}}
    WHERE reason IS NOT NULL
), retried AS (
    SELECT DISTINCT * FROM refused JOIN (WITH fuels AS (FROM merged) FROM {{judged_production_feed}})
    USING (seq)
), decided AS (
    SELECT r.*, reason IS NULL AND p.plant_id IS NULL AND seq = min(seq) OVER (
               PARTITION BY r.plant_id, r.report_month, r.fuel_id, reason) AS inserted
    FROM retried r LEFT JOIN production p
    ON (p.plant_id, p.report_month, p.fuel_id) = (r.plant_id, r.report_month, r.fuel_id)
)
SELECT seq, plant_id, first_reason,
       CASE WHEN inserted THEN 'inserted' WHEN reason IS NULL THEN 'duplicate' ELSE 'refused' END
           AS outcome,
       reason, if(inserted, report_month, NULL) AS report_month,
       if(inserted, fuel_id, NULL) AS fuel_id, if(inserted, net, NULL) AS net_generation,
       if(inserted, gross, NULL) AS gross_generation
FROM decided
