-- uses: cleaned_rows
SELECT row_number() OVER best_first AS overall_rank, row_id, movie_id, title, rating, votes
FROM cleaned_rows
WINDOW best_first AS (
    ORDER BY rating DESC, coalesce(votes, 0) DESC, movie_id NULLS LAST, title, year, genres, votes NULLS LAST, row_id
)
