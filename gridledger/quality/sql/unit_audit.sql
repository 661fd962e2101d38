SELECT count(*) FILTER (strip_accents(lower(net_units)) <> 'megawatthours'
                        OR strip_accents(lower(gross_units)) <> 'megawatthours') AS mismatches
FROM production
