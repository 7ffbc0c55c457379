-- uses: distinct_samples
SELECT run_id, url, planned_requests, count(sample_id) AS requests, count(*) FILTER (succeeded) AS ok,
       (epoch_us(max(finished_at)) - epoch_us(min(sent_at))) / 1e6 AS elapsed_sec,
       CASE WHEN elapsed_sec > 0 THEN requests / elapsed_sec END AS qps
FROM load_runs LEFT JOIN distinct_samples USING (run_id)
GROUP BY run_id, url, planned_requests
