-- uses: cleaned_rows
SELECT year, CAST(row_number() OVER best_first AS INTEGER) AS rank_in_year, row_id, title, rating, votes
FROM cleaned_rows
WHERE year >= 1900
WINDOW best_first AS (PARTITION BY year ORDER BY rating DESC, coalesce(votes, 0) DESC, movie_id NULLS LAST, row_id)
QUALIFY rank_in_year <= 3
