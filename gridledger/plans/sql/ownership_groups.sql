WITH RECURSIVE stakes AS (
    SELECT DISTINCT plant_id, entity_id FROM generators WHERE entity_id IS NOT NULL
), partners AS (
    SELECT DISTINCT a.entity_id, b.entity_id AS partner FROM stakes a JOIN stakes b USING (plant_id)
), reached AS (
    SELECT entity_id, entity_id AS origin FROM stakes
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (entity_id) WHERE origin < partner
)
SELECT entity_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_owners,
       CAST(sum(mw) OVER (PARTITION BY group_id) AS DECIMAL(16,2)) AS group_mw
FROM (SELECT entity_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT entity_id, sum(coalesce(nameplate_mw, 0)) AS mw FROM generators GROUP BY ALL)
USING (entity_id)
