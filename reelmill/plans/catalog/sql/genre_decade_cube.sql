-- uses: cleaned_rows, distinct_genre_rows
SELECT 'genre_decade' AS level, genre, decade, count(*) AS movie_count, avg(rating) AS avg_rating
FROM distinct_genre_rows GROUP BY genre, decade
UNION ALL SELECT 'genre', genre, NULL, count(*), avg(rating) FROM distinct_genre_rows GROUP BY genre
UNION ALL SELECT 'decade', NULL, decade, count(*), avg(rating) FROM cleaned_rows GROUP BY decade
UNION ALL SELECT 'total', NULL, NULL, count(*), avg(rating) FROM cleaned_rows
