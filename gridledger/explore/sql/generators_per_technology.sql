SELECT technology, count(*) AS generators FROM generators GROUP BY technology
