SELECT plant_id, CAST((position - 1) // 5000 AS INTEGER) AS page_no, count(*) AS records,
       first(period ORDER BY position) AS first_period, first(seq ORDER BY position) AS first_seq,
       last(period ORDER BY position) AS last_period, last(seq ORDER BY position) AS last_seq
FROM {{record_positions}}
GROUP BY plant_id, page_no
