SELECT p.plant_id, if(l.line_no IS NULL, p.latitude, l.latitude) AS latitude,
       if(l.line_no IS NULL, p.longitude, l.longitude) AS longitude,
       l.line_no IS NOT NULL AS matched
FROM plants p LEFT JOIN {{read_plant_atlas}} l ON l.plant_id = p.plant_id AND NOT l.unreadable
QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY l.line_no DESC) = 1
