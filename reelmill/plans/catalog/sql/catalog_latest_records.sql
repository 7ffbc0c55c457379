-- uses: cleaned_rows
SELECT movie_id, title, rating, genres, year, votes, crawled_at, count(*) OVER (PARTITION BY movie_id) AS record_count
FROM cleaned_rows
WHERE trim(movie_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC NULLS LAST, row_id DESC) = 1
