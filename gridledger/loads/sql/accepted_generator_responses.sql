-- The records of good responses that the load accepts, as they were written.
WITH generator_feed AS {{generator_feed_from_responses}}
SELECT * EXCLUDE (report_month, started, nameplate, summer, winter, fuel_id, reason)
FROM {{judged_generator_feed}} WHERE reason IS NULL
