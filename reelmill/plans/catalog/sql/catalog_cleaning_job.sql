-- uses: cleaned_rows
SELECT movie_id, title, rating, genres, year, votes FROM cleaned_rows
