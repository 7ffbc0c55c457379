-- uses: genre_rows
SELECT genre, count(*) AS movie_count, avg(rating) AS avg_rating FROM genre_rows GROUP BY genre
