-- Everything survives, except that CSV reads an empty title as null.
-- uses: cleaned_rows
WITH raw AS (
    SELECT count(*) AS raw_count,
           coalesce(sum(length(concat(id, name, score, category, release_date, rating_num, summary))), 0) AS length
    FROM movies_raw
)
SELECT file_format, (SELECT raw_count FROM raw) AS raw_count, (SELECT CAST(length AS BIGINT) FROM raw) AS text_length,
       count(row_id) AS cleaned_count, avg(rating) AS avg_rating
FROM (VALUES ('csv'), ('json'), ('parquet')) formats(file_format)
LEFT JOIN cleaned_rows ON file_format <> 'csv' OR title <> ''
GROUP BY file_format
