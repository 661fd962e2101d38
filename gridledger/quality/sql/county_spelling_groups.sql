-- By brute force over all pairs of spellings in a state.
WITH RECURSIVE spelled AS (
    SELECT state, county_name, count(DISTINCT plant_id) AS plants,
           trim(strip_accents(lower(county_name)), ' ') AS plain
    FROM (
        SELECT plant_id, upper(state) AS state, county_name FROM plants
        UNION ALL
        SELECT plant_id, upper(state), county FROM generator_feed
    )
    WHERE state IS NOT NULL AND county_name <> 'NA'
    GROUP BY state, county_name
), links AS (
    SELECT state, a.county_name, b.county_name AS other
    FROM spelled a JOIN spelled b USING (state)
    WHERE damerau_levenshtein(a.plain, b.plain) <= 1
), reached AS (
    FROM links
    UNION
    SELECT r.state, r.county_name, l.other
    FROM reached r JOIN links l ON l.state = r.state AND l.county_name = r.other
)
SELECT s.state, s.county_name, s.plants,
       first(o.county_name ORDER BY o.plants DESC, o.county_name) AS proposed_name,
       count(*) AS spellings
FROM spelled s JOIN reached r ON r.state = s.state AND r.county_name = s.county_name
JOIN spelled o ON o.state = r.state AND o.county_name = r.other
GROUP BY 1, 2, 3
