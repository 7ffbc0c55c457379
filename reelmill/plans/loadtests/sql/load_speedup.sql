-- uses: load_report_job
WITH settings AS (
    SELECT load_runs.url, concurrency, count(*) AS runs, sum(requests) / sum(elapsed_sec) AS qps
    FROM load_report_job JOIN load_runs USING (run_id)
    WHERE elapsed_sec > 0 AND concurrency > 0
    GROUP BY ALL
),
compared AS (
    SELECT *, first(concurrency) OVER lowest_first AS base_concurrency, qps / first(qps) OVER lowest_first AS speedup
    FROM settings
    WINDOW lowest_first AS (PARTITION BY url ORDER BY concurrency)
)
SELECT *,
       CASE WHEN concurrency > base_concurrency
            THEN (1 - 1 / speedup) * concurrency / (concurrency - base_concurrency) END AS parallel_share
FROM compared
