SELECT response_id, record_no, endpoint AS facet, item ->> 'id' AS code,
       item ->> 'name' AS description
FROM (
    SELECT response_id, endpoint, unnest(items) AS item,
           CAST(unnest(range(len(items))) AS INTEGER) AS record_no
    FROM (
        SELECT *, json_extract(doc, '$.response.facets[*]') AS items
        FROM {{judged_responses}}
        WHERE outcome = 'ok' AND endpoint NOT IN ('generator', 'production')
    )
)
