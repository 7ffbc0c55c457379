WITH spans AS (
    SELECT run_id, min(sent_at) AS started_at, greatest(max(finished_at), min(sent_at)) AS ended_at
    FROM load_samples SEMI JOIN load_runs USING (run_id) GROUP BY run_id
), served AS (
    SELECT spans.*, pod, ts, ts < started_at AS is_before, ts >= ended_at + INTERVAL 300 SECOND AS is_after,
           bool_or(ts < started_at) OVER (PARTITION BY run_id, pod) AS was_there
    FROM spans LEFT JOIN (SELECT * FROM api_requests WHERE pod IS NOT NULL)
        ON ts >= started_at - INTERVAL 300 SECOND AND ts < ended_at + INTERVAL 600 SECOND
)
SELECT run_id, started_at, ended_at,
       CAST(count(DISTINCT pod) FILTER (is_before) AS INTEGER) AS pods_before,
       CAST(count(DISTINCT pod) FILTER (NOT is_before AND NOT is_after) AS INTEGER) AS pods_loaded,
       CAST(count(DISTINCT pod) FILTER (is_after) AS INTEGER) AS pods_after,
       (epoch_us(min(ts) FILTER (NOT was_there AND NOT is_after)) - epoch_us(started_at)) / 1e6 AS new_pod_delay_sec,
       CASE WHEN pods_before = 0 OR pods_loaded = 0 THEN 'no_data'
            WHEN pods_loaded <= pods_before THEN 'no_scale_out'
            WHEN pods_after BETWEEN 1 AND pods_before THEN 'scaled_back'
            ELSE 'scaled_out' END AS verdict
FROM served GROUP BY run_id, started_at, ended_at
