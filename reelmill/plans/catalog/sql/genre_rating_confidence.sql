-- uses: cleaned_rows, distinct_genre_rows
SELECT genre, count(*) AS movie_count, avg(rating) AS avg_rating,
       avg_rating - 1.96 * stddev_samp(rating) / sqrt(movie_count) AS ci_low,
       avg_rating + 1.96 * stddev_samp(rating) / sqrt(movie_count) AS ci_high,
       CASE WHEN movie_count < 30 THEN 'small_sample'
            WHEN ci_low > (SELECT avg(rating) FROM cleaned_rows) THEN 'above'
            WHEN ci_high < (SELECT avg(rating) FROM cleaned_rows) THEN 'below'
            ELSE 'unclear' END AS verdict
FROM distinct_genre_rows
GROUP BY genre
