SELECT technology, count(*) AS generators, count(DISTINCT plant_id) AS plants,
       CAST(sum(g.nameplate_mw) AS DECIMAL(16,2)) AS nameplate_mw,
       CAST(sum(summer_mw) AS DECIMAL(16,2)) AS summer_mw,
       CAST(sum(winter_mw) AS DECIMAL(16,2)) AS winter_mw,
       sum(date_diff('month', operating_month, DATE '2021-12-01') / 12 * g.nameplate_mw)
           FILTER (g.nameplate_mw > 0)
       / sum(g.nameplate_mw) FILTER (g.nameplate_mw > 0 AND operating_month IS NOT NULL)
       AS mean_age_years
FROM {{available_generators}} g
GROUP BY technology
