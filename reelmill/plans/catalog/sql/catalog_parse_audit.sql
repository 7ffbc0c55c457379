-- uses: standard_rows
WITH both_forms AS (SELECT movies_raw.*, rating, year, votes FROM movies_raw JOIN standard_rows USING (row_id)),
cells(field, text, unreadable, suspect) AS (
    SELECT 'rating', score, rating IS NULL OR isnan(rating), rating < 0 OR rating > 10 FROM both_forms
    UNION ALL
    SELECT 'year', release_date, year IS NULL, year > year(crawled_at) FROM both_forms
    UNION ALL
    SELECT 'votes', rating_num, votes IS NULL, regexp_matches(rating_num, '[-.万]') FROM both_forms
)
SELECT field,
       CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
            WHEN unreadable THEN 'unreadable'
            WHEN suspect THEN 'suspect'
            ELSE 'ok' END AS outcome,
       count(*) AS row_count, min(text) AS example
FROM cells
GROUP BY ALL
