SELECT count(*) FILTER (net_generation < 0) AS consuming, count(*) AS facts FROM production
