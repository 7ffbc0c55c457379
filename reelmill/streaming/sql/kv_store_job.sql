-- uses: distinct_requests, kv_write_validation
SELECT kv_key, kv_value, ts AS updated_at, request_id
FROM kv_write_validation JOIN distinct_requests USING (request_id, kv_key)
WHERE outcome = 'stored'
QUALIFY row_number() OVER (PARTITION BY kv_key ORDER BY ts DESC, request_id DESC) = 1
