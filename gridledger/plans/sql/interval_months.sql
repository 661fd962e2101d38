-- Every status interval once for each month that it covers.
SELECT *, CAST(unnest(generate_series(start_month, end_month, INTERVAL 1 MONTH)) AS DATE)
          AS report_month
FROM status_intervals
