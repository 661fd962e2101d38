SELECT period, count(*) AS records, report_month FROM {{typed_production_feed}} GROUP BY ALL
