-- uses: distinct_requests
SELECT CAST(ts AS DATE) AS request_day, method, endpoint, count(*) AS requests, count(DISTINCT remote_addr) AS clients
FROM distinct_requests
GROUP BY ALL
