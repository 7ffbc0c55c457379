-- DuckDB respells JSON numbers such as 1e3.
-- uses: distinct_requests
WITH writes AS (
    SELECT request_id, kv_key, body, lower(trim(split_part(content_type, ';', 1))) AS media_type,
           media_type = 'application/json' OR media_type LIKE 'application/%+json' AS is_json,
           CASE WHEN is_json AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS object,
           regexp_extract('&' || body || '&', '&value(=[^&]*)?&') AS form_field
    FROM distinct_requests
    WHERE method = 'POST' AND endpoint = 'kv'
)
SELECT request_id, kv_key,
       CASE WHEN is_json AND (object IS NULL OR json_type(object, '$.value') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
            THEN 'invalid'
            WHEN (object ->> 'value') IS NOT NULL THEN 'stored'
            WHEN media_type = 'application/x-www-form-urlencoded' AND form_field <> '' THEN 'stored'
            ELSE 'missing_value' END AS outcome,
       CASE WHEN outcome <> 'stored' THEN NULL
            WHEN is_json THEN object ->> 'value'
            ELSE url_decode(replace(form_field[8:-2], '+', ' ')) END AS kv_value
FROM writes
