-- Rounding in decimals makes ties go up whatever the order of summation.
-- uses: genre_rows
SELECT genre, count(*) AS movie_count,
       CAST(round(CAST(avg(rating) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS avg_rating,
       CAST(round(CAST(stddev_samp(rating) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS std_rating
FROM genre_rows
GROUP BY genre
ORDER BY avg_rating DESC, movie_count DESC, genre
