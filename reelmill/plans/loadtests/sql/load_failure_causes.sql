-- uses: distinct_samples
SELECT url, coalesce('status ' || status, error, 'no reply') AS cause,
       count(*) AS failures, count(DISTINCT run_id) AS runs, min(concurrency) AS lowest_concurrency,
       count(*) / any_value(requests) AS request_share
FROM (SELECT *, count(*) OVER (PARTITION BY url) AS requests FROM distinct_samples JOIN load_runs USING (run_id))
WHERE succeeded IS NOT TRUE
GROUP BY url, cause
