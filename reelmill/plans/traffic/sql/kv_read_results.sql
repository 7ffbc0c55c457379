-- uses: distinct_requests, kv_write_validation
SELECT request_id, kv_key, last_value(kv_value IGNORE NULLS) OVER so_far AS kv_value,
       last_value(CASE WHEN outcome = 'stored' THEN request_id END IGNORE NULLS) OVER so_far AS write_request_id
FROM distinct_requests LEFT JOIN kv_write_validation USING (request_id, kv_key)
WHERE endpoint = 'kv'
WINDOW so_far AS (PARTITION BY kv_key ORDER BY ts, request_id)
QUALIFY method = 'GET'
