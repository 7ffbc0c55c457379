-- uses: genre_rows
SELECT row_id, movie_id, title, rating, genres, year, votes, genre FROM genre_rows
