WITH centred AS (
    SELECT *, median(CAST(net_generation AS DECIMAL(18,4)))
              OVER (PARTITION BY plant_id, fuel_id) AS middle
    FROM production WHERE net_generation IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY plant_id, fuel_id) >= 12
), spread AS (
    SELECT *, median(abs(net_generation - middle))
           OVER (PARTITION BY plant_id, fuel_id) AS deviation
    FROM centred
)
SELECT plant_id, report_month, fuel_id, net_generation, CAST(middle AS DOUBLE) AS median_generation,
       CAST(deviation AS DOUBLE) AS median_deviation
FROM spread WHERE deviation > 0 AND abs(net_generation - middle) > 10 * deviation
