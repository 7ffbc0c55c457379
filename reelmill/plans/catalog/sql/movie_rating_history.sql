-- uses: cleaned_rows
WITH observations AS (
    SELECT movie_id, crawled_at, arg_max(rating, row_id) AS rating
    FROM cleaned_rows
    WHERE crawled_at IS NOT NULL AND trim(movie_id, ' ') <> ''
    GROUP BY ALL
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY movie_id ORDER BY crawled_at) AS INTEGER) AS period_no
    FROM (SELECT *, rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY movie_id ORDER BY crawled_at) AS changed
          FROM observations)
)
SELECT movie_id, period_no, rating, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY movie_id ORDER BY period_no) AS valid_to, count(*) AS observations
FROM numbered
GROUP BY movie_id, period_no, rating
