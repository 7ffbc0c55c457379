-- uses: distinct_genre_rows
WITH RECURSIVE known AS (SELECT row_id, genre, rating FROM distinct_genre_rows WHERE genre <> 'Unknown'),
members(row_id, rating, genre_set, last_genre, set_size) AS (
    SELECT DISTINCT row_id, rating, CAST(NULL AS VARCHAR), '', 0 FROM known
    UNION ALL
    SELECT row_id, members.rating, concat_ws('/', genre_set, genre), genre, set_size + 1
    FROM members JOIN known USING (row_id)
    WHERE genre > last_genre
    QUALIFY count(*) OVER (PARTITION BY genre_set, genre)
            >= (SELECT greatest(5, count(DISTINCT row_id) / 500) FROM known)
)
SELECT genre_set, set_size, count(*) AS movie_count, avg(rating) AS avg_rating
FROM members
WHERE set_size > 0
GROUP BY ALL
