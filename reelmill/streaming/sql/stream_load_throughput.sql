-- uses: distinct_samples
SELECT run_id, date_trunc('second', finished_at) AS second_start, url, count(*) AS completed,
       count(*) FILTER (succeeded) AS ok, max(epoch_us(finished_at) - epoch_us(sent_at)) / 1000 AS max_latency_ms
FROM distinct_samples LEFT JOIN load_runs USING (run_id)
GROUP BY ALL
