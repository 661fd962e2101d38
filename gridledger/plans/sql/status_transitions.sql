WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, gen_id
                                 ORDER BY start_month, end_month, status) AS turn
    FROM status_intervals WHERE status IS NOT NULL
)
SELECT CAST(year(b.start_month) AS INTEGER) AS year, a.status AS from_status, b.status AS to_status,
       count(*) AS transitions, count(DISTINCT (a.plant_id, a.gen_id)) AS generators,
       avg(date_diff('month', a.start_month, a.end_month) + 1) AS mean_months_before
FROM ordered a
JOIN ordered b ON b.plant_id = a.plant_id AND b.gen_id = a.gen_id AND b.turn = a.turn + 1
WHERE a.status <> b.status
GROUP BY 1, 2, 3
