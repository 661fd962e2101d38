WITH codes AS (
    SELECT facet, strip_accents(lower(code)) AS code FROM {{load_lookups}}
    UNION SELECT 'balancing_authority_code', 'unknown'
), listed AS (SELECT facet || ' ' || code FROM codes), owners AS (
    FROM entities
    WHERE sector_code IS NULL OR 'sector ' || strip_accents(lower(sector_code)) IN (FROM listed)
), sites AS (
    FROM plants WHERE 'state ' || strip_accents(lower(state)) IN (FROM listed)
), units AS (
    FROM generators SEMI JOIN sites USING (plant_id)
    WHERE (entity_id IS NULL OR entity_id IN (SELECT entity_id FROM owners))
      AND (fuel_id IS NULL OR fuel_id IN (SELECT fuel_id FROM fuels))
      AND (technology IS NULL OR 'technology ' || strip_accents(lower(technology)) IN (FROM listed))
      AND (ba_code IS NULL
           OR 'balancing_authority_code ' || strip_accents(lower(ba_code)) IN (FROM listed))
), runs AS (
    FROM status_intervals SEMI JOIN units USING (plant_id, gen_id)
    WHERE status IS NULL OR 'status ' || strip_accents(lower(status)) IN (FROM listed)
), facts AS (
    FROM production SEMI JOIN sites USING (plant_id) SEMI JOIN fuels USING (fuel_id)
), counted (table_name, row_count, offered, total) AS (
    SELECT name, count(code), NULL, NULL
    FROM (VALUES ('states', 'state'), ('technologies', 'technology'), ('sectors', 'sector'),
                 ('statuses', 'status'), ('authorities', 'balancing_authority_code')) t (name, facet)
    LEFT JOIN codes USING (facet) GROUP BY name
    UNION ALL SELECT 'categories', count(DISTINCT category), NULL, NULL FROM fuels
    UNION ALL SELECT 'subcategories', count(DISTINCT subcategory), NULL, NULL FROM fuels
    UNION ALL SELECT 'fuels', count(*), NULL, NULL FROM fuels
    UNION ALL SELECT 'counties', count(*), NULL, NULL FROM (
        SELECT DISTINCT strip_accents(lower(state)), strip_accents(lower(county_name)) FROM sites)
    UNION ALL SELECT 'entities', count(*), (SELECT count(*) FROM entities), NULL FROM owners
    UNION ALL SELECT 'plants', count(*), (SELECT count(*) FROM plants), NULL FROM sites
    UNION ALL SELECT 'status_intervals', count(*), (SELECT count(*) FROM status_intervals), NULL
              FROM runs
    UNION ALL SELECT 'generators', count(*), (SELECT count(*) FROM generators), sum(nameplate_mw)
              FROM units
    UNION ALL SELECT 'production', count(*), (SELECT count(*) FROM production), sum(net_generation)
              FROM facts
)
SELECT table_name, row_count, coalesce(offered - row_count, 0) AS refused,
       total::DECIMAL(24,2) AS total
FROM counted
