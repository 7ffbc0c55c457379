-- Every request once, with its endpoint and key.
SELECT DISTINCT *,
       nullif(regexp_extract(path, '^/api/kv/([^/]+)$', 1), '') AS kv_key,
       CASE WHEN path = '/api/ping' THEN 'ping'
            WHEN path = '/api/count' THEN 'count'
            WHEN kv_key IS NOT NULL THEN 'kv'
            ELSE 'other' END AS endpoint,
       method = 'GET' AND path = '/api/count' AS is_visit
FROM api_requests
