-- uses: genre_rows, genre_summary
SELECT genre, CAST(row_number() OVER best_first AS INTEGER) AS rank_in_genre, title, rating, year,
       movie_count AS genre_movie_count, avg_rating AS genre_avg_rating
FROM genre_rows JOIN genre_summary USING (genre)
WINDOW best_first AS (
    PARTITION BY genre ORDER BY rating DESC, coalesce(votes, 0) DESC, movie_id NULLS LAST, title, year
)
QUALIFY rank_in_genre <= 3
ORDER BY genre, rank_in_genre
