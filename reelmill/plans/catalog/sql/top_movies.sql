-- uses: cleaned_rows
SELECT movie_id, title, rating, year, genres, votes
FROM cleaned_rows
ORDER BY rating DESC, coalesce(votes, 0) DESC, movie_id NULLS LAST, title, year, genres, votes NULLS LAST
LIMIT 10
