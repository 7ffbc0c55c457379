-- uses: distinct_genre_rows
WITH known AS (
    SELECT row_id, genre, rating, count(*) OVER (PARTITION BY genre) AS size
    FROM distinct_genre_rows
    WHERE genre <> 'Unknown'
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count, avg(a.rating) AS avg_rating,
       count(*) * (SELECT count(DISTINCT row_id) FROM known) / (a.size * b.size) AS lift
FROM known a JOIN known b ON a.row_id = b.row_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
