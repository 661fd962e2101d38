WITH lines AS (
    SELECT line_no, plant_id, state, a.latitude, a.longitude
    FROM {{read_plant_atlas}} a JOIN plants USING (plant_id)
    WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
), hearts AS (
    SELECT state, floor(latitude) AS north, floor(longitude) AS east
    FROM lines
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY state ORDER BY count(DISTINCT plant_id) DESC, north, east) = 1
)
SELECT lines.*, greatest(abs(longitude - north), abs(latitude - east)) <= 10 AS swapped
FROM lines JOIN hearts USING (state)
WHERE greatest(abs(latitude - north), abs(longitude - east)) > 10
