-- uses: distinct_requests
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM distinct_requests
    WHERE remote_addr IS NOT NULL
)
SELECT remote_addr, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (is_visit) AS visits
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY remote_addr ORDER BY ts) AS session_no FROM gaps)
GROUP BY remote_addr, session_no
