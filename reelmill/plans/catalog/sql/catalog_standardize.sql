-- uses: standard_rows
SELECT row_id, movie_id, title, rating, genres, year, votes FROM standard_rows
