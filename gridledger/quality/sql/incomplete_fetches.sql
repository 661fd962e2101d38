WITH asked AS (FROM {{judged_responses}} WHERE plant_id IS NOT NULL), answers AS (
    SELECT endpoint, plant_id, request_id, records, (doc -> '$.response.data')::VARCHAR AS content,
           if(request_id IS NULL, NULL, coalesce(page_offset, 0)) AS page,
           if(outcome = 'empty', 0,
              coalesce(TRY_CAST(doc ->> '$.response.total' AS BIGINT), records)) AS expected
    FROM asked LEFT JOIN fetch_log USING (response_id) WHERE outcome IN ('ok', 'empty')
), logged AS (
    SELECT endpoint, plant_id, expected, request_id, list_unique(
               flatten(list(range(greatest(page, 0), least(page + records, expected))))) AS covered
    FROM answers WHERE page IS NOT NULL GROUP BY ALL
), unlogged AS (
    SELECT endpoint, plant_id, expected, sum(records) AS loose
    FROM (
        SELECT endpoint, plant_id, expected, max(records) AS records
        FROM answers GROUP BY endpoint, plant_id, expected, content HAVING count(page) = 0
    )
    GROUP BY ALL
), requests AS (
    SELECT endpoint, plant_id, expected, loose::BIGINT AS received FROM unlogged
    UNION ALL
    SELECT endpoint, plant_id, expected, (covered + if(covered + loose <= expected, loose, 0))::BIGINT
    FROM logged LEFT JOIN unlogged USING (endpoint, plant_id, expected)
), closest AS (
    FROM (SELECT DISTINCT endpoint, plant_id FROM asked)
           LEFT JOIN requests USING (endpoint, plant_id)
    QUALIFY row_number() OVER (PARTITION BY endpoint, plant_id
                               ORDER BY expected = 0, expected - received, expected) = 1
)
SELECT endpoint, plant_id, expected, coalesce(received, 0) AS received,
       if(expected IS NULL, 'never_answered', 'pages_missing') AS problem
FROM closest WHERE coalesce(closest.received < expected, true)
