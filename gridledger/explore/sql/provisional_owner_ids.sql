SELECT entity_name, min(seq) AS seq,
       row_number() OVER (ORDER BY min(f.seq))
       + coalesce(greatest((SELECT max(entity_id) FROM entities),
                           (SELECT max(entity_id) FROM generator_feed)), 0) AS entity_id
FROM generator_feed f ANTI JOIN entities USING (entity_name)
WHERE entity_name IS NOT NULL
GROUP BY entity_name
