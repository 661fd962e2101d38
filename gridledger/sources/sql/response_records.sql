-- The records of the good data pages; seq is their order of arrival.
SELECT *, row_number() OVER (ORDER BY response_id, record_no) AS seq
FROM (
    SELECT response_id, endpoint, plant_id, unnest(items) AS item,
           CAST(unnest(range(len(items))) AS INTEGER) AS record_no
    FROM (
        SELECT *, json_extract(doc, '$.response.data[*]') AS items
        FROM {{judged_responses}} WHERE outcome = 'ok'
    )
)
