-- Typed generator records with their fuel and the reason for refusing them, if any.
WITH codes AS (
    SELECT facet, strip_accents(lower(code)) AS code FROM facet_values WHERE code IS NOT NULL
)
SELECT r.*, f.fuel_id,
       CASE WHEN plant_id IS NULL OR gen_id IS NULL THEN 'no_key'
            WHEN report_month IS NULL THEN 'bad_period'
            WHEN NOT EXISTS (FROM codes WHERE facet = 'state'
                             AND code = strip_accents(lower(r.state))) THEN 'unknown_state'
            WHEN NOT EXISTS (FROM codes WHERE facet = 'technology'
                             AND code = strip_accents(lower(r.technology)))
            THEN 'unknown_technology'
            WHEN NOT EXISTS (FROM codes WHERE facet = 'sector'
                             AND code = strip_accents(lower(r.sector_code))) THEN 'unknown_sector'
            WHEN NOT EXISTS (FROM codes WHERE facet = 'status'
                             AND code = strip_accents(lower(r.status))) THEN 'unknown_status'
            WHEN f.fuel_id IS NULL THEN 'unknown_fuel'
            WHEN operating_month IS NOT NULL AND started IS NULL THEN 'bad_operating_month'
            WHEN nameplate_mw IS NOT NULL AND nameplate IS NULL
              OR summer_mw IS NOT NULL AND summer IS NULL
              OR winter_mw IS NOT NULL AND winter IS NULL THEN 'bad_capacity' END AS reason
FROM {{typed_generator_feed}} r
LEFT JOIN {{fuel_ids}} f ON f.fuel_key = strip_accents(lower(r.fuel_code))
