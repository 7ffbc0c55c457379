-- uses: distinct_requests
SELECT date_trunc('minute', ts) - to_minutes(minutes_back) AS interval_start, endpoint, count(*) AS requests,
       count(*) FILTER (logged_at > ts + INTERVAL 60 SECOND) AS late_requests, count(*) / 300 AS qps
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM distinct_requests)
GROUP BY ALL
