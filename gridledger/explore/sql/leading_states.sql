SELECT state, subcategory, CAST(net AS DECIMAL(24,2)) AS net_generation
FROM (
    SELECT state, subcategory, sum(net_generation) AS net FROM {{facts_with_place_and_class}}
    WHERE year(report_month) = 2021 AND subcategory <> 'Storage' GROUP BY ALL
)
QUALIFY net = max(net) OVER (PARTITION BY subcategory)
