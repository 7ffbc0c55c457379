-- uses: distinct_requests
WITH served AS (
    SELECT request_id, pod, ts, lead(ts) OVER (PARTITION BY pod ORDER BY ts, request_id) AS back_at
    FROM distinct_requests WHERE pod IS NOT NULL
), silences AS (
    SELECT *,
           coalesce(back_at, (SELECT max(ts) FROM served)) >= ts + INTERVAL 10 MINUTE
           AND (SELECT count(*) FROM served other
                WHERE time_bucket(INTERVAL 5 MINUTE, other.ts) > own.ts
                  AND other.ts < coalesce(time_bucket(INTERVAL 5 MINUTE, own.back_at), 'infinity')) >= 40 AS stops
    FROM served own
), events(event_at, pod, event) AS (
    SELECT ts, pod, 'started' FROM silences QUALIFY lag(stops, 1, true) OVER (PARTITION BY pod ORDER BY ts, request_id)
    UNION ALL
    SELECT ts, pod, 'stopped' FROM silences WHERE stops
)
SELECT *,
       CAST(sum(if(event = 'started', 1, -1)) OVER (ORDER BY event_at, event, pod) AS BIGINT) AS pods_after,
       (SELECT count(*) FROM distinct_requests
        WHERE time_bucket(INTERVAL 5 MINUTE, ts) = time_bucket(INTERVAL 5 MINUTE, event_at) - INTERVAL 5 MINUTE
       ) AS requests_before
FROM events
