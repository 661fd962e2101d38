-- By brute force over all pairs of plants in a state.
WITH placed AS (
    SELECT plant_id, state, county_name, radians(latitude) AS lat, radians(longitude) AS lon
    FROM plants WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.plant_id, b.plant_id AS neighbour_id, b.county_name AS suggested_county,
           CAST(round(2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
                + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS BIGINT)
                       AS distance_m
    FROM placed a JOIN placed b USING (state)
    WHERE a.county_name = 'NA' AND b.county_name <> 'NA'
)
SELECT p.plant_id, neighbour_id, suggested_county, distance_m
FROM placed p LEFT JOIN pairs n ON n.plant_id = p.plant_id AND distance_m <= 50000
WHERE p.county_name = 'NA'
QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY distance_m, neighbour_id) = 1
