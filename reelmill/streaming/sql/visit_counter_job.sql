-- uses: distinct_requests
SELECT 'visit_count' AS counter_name, count(*) AS visit_count, max(ts) AS last_visit_at
FROM distinct_requests
WHERE is_visit
