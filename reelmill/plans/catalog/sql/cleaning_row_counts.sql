-- uses: standard_rows
SELECT count(*) AS raw_count,
       count(*) FILTER (kept) AS cleaned_count,
       raw_count - cleaned_count AS removed,
       count(*) FILTER (kept AND genres IS NULL) AS genres_filled,
       count(*) FILTER (kept AND year IS NULL) AS year_filled
FROM (SELECT *, title IS NOT NULL AND NOT isnan(rating) AS kept FROM standard_rows)
