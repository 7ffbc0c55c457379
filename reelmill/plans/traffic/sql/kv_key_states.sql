-- uses: distinct_requests, kv_write_validation
SELECT kv_key, first(kv_value ORDER BY ts DESC, request_id DESC) FILTER (outcome = 'stored') AS kv_value,
       count(*) FILTER (outcome = 'stored') AS stored_writes, count(*) FILTER (outcome <> 'stored') AS refused_writes,
       count(*) FILTER (method = 'GET') AS read_count
FROM distinct_requests LEFT JOIN kv_write_validation USING (request_id, kv_key)
WHERE endpoint = 'kv' AND method IN ('GET', 'POST')
GROUP BY kv_key
