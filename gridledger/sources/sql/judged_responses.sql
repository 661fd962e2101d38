-- Every response with its parsed body, outcome and number of records.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM feed_responses
), sized AS (
    SELECT *,
           coalesce(nullif(json_array_length(doc, '$.response.data'), 0),
                    json_array_length(doc, '$.response.facets'), 0) AS elements
    FROM parsed
), judged AS (
    SELECT *,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.error') <> 'NULL' THEN 'error'
                WHEN TRY_CAST(doc ->> '$.response.total' AS DOUBLE) = 0 THEN 'empty'
                WHEN TRY_CAST(doc ->> '$.response.totalFacets' AS DOUBLE) = 0 THEN 'empty'
                WHEN elements = 0 THEN 'no_data'
                ELSE 'ok' END AS outcome
    FROM sized
)
SELECT *, CAST(if(outcome = 'ok', elements, 0) AS BIGINT) AS records FROM judged
