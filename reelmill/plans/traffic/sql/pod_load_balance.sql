-- uses: distinct_requests
WITH intervals AS (
    SELECT interval_start, CAST(sum(served) AS BIGINT) AS requests, CAST(count(*) AS INTEGER) AS active_pods,
           first(pod ORDER BY served DESC, pod) AS busiest_pod, max(served) / sum(served) AS busiest_share
    FROM (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS interval_start, pod, count(*) AS served
          FROM distinct_requests WHERE pod IS NOT NULL GROUP BY ALL)
    GROUP BY interval_start
)
SELECT this.*, this.active_pods - previous.active_pods AS pod_change
FROM intervals this
LEFT JOIN intervals previous ON previous.interval_start = this.interval_start - INTERVAL 5 MINUTE
