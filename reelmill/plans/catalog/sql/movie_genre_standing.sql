-- uses: distinct_genre_rows
SELECT row_id, genre, rating,
       rank() OVER (PARTITION BY genre ORDER BY rating DESC) AS rank_in_genre,
       cume_dist() OVER (PARTITION BY genre ORDER BY rating) AS share_at_or_below,
       avg(rating) OVER (PARTITION BY genre) AS genre_avg_rating
FROM distinct_genre_rows
