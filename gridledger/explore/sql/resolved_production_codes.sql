SELECT r.seq, r.fuel_code, f.fuel_id, r.state,
       (SELECT arg_min(code, v.seq) FROM facet_values v WHERE facet = 'state'
        AND strip_accents(lower(code)) = strip_accents(lower(r.state))) AS listed_state
FROM production_feed r LEFT JOIN {{fuel_ids}} f ON f.fuel_key = strip_accents(lower(r.fuel_code))
