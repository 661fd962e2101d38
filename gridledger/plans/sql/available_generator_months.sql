-- Each generator once for every month in which it was in service or on standby.
SELECT DISTINCT plant_id, gen_id, report_month, entity_id, nameplate_mw
FROM {{interval_months}} JOIN generators USING (plant_id, gen_id)
WHERE status IN ('OP', 'SB')
