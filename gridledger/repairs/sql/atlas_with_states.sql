-- Typed atlas lines with the code of their state.
SELECT a.*,
       (SELECT arg_min(code, seq) FROM facet_values
        WHERE facet = 'state' AND code IS NOT NULL
          AND strip_accents(lower(description)) = strip_accents(lower(a.state_name))) AS atlas_state
FROM {{read_plant_atlas}} a
