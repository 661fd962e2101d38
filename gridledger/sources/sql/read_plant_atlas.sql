WITH blanked AS (
    SELECT line_no, plant_id,
           nullif(nullif(plant_name, ''), 'NA') AS plant_name,
           nullif(nullif(county, ''), 'NA') AS county,
           nullif(nullif(state_name, ''), 'NA') AS state_name,
           nullif(nullif(latitude, ''), 'NA') AS lat,
           nullif(nullif(longitude, ''), 'NA') AS lon
    FROM plant_atlas
), typed AS (
    SELECT *,
       CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(lat) AS DECIMAL(9,6)) END AS latitude,
       CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(lon) AS DECIMAL(9,6)) END AS longitude
    FROM blanked
)
SELECT line_no, plant_id, plant_name, county, state_name, latitude, longitude,
       (lat IS NULL) <> (latitude IS NULL) OR (lon IS NULL) <> (longitude IS NULL) AS unreadable
FROM typed
