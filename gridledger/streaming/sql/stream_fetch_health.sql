SELECT endpoint, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(*) AS responses, count(*) FILTER (outcome <> 'ok') AS unusable,
       CAST(sum(records) AS BIGINT) AS records
FROM {{judged_responses}}
GROUP BY endpoint, hour_start
