SELECT r.nameplate_mw AS written, count(*) AS records, r.nameplate AS nameplate_mw
FROM {{typed_generator_feed}} r GROUP BY 1, 3
