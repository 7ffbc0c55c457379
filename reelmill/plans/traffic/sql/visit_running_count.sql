-- uses: distinct_requests
SELECT request_id, ts, row_number() OVER (ORDER BY ts, request_id) AS visit_count FROM distinct_requests WHERE is_visit
