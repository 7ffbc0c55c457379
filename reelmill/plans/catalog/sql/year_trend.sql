-- The exact lower median, which the sketch matches for years of fewer than 5000 movies.
-- uses: cleaned_rows
SELECT year, count(*) AS movie_count,
       CAST(round(CAST(avg(rating) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS avg_rating,
       CAST(round(CAST(quantile_disc(rating, 0.5) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS median_rating
FROM cleaned_rows
WHERE year >= 1900
GROUP BY year
ORDER BY year
