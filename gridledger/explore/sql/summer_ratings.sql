SELECT plant_id, gen_id,
       round(CAST(summer_mw * 100000 AS BIGINT) / nullif(CAST(nameplate_mw * 100 AS BIGINT), 0))
       / 10 AS summer_pct
FROM generators
