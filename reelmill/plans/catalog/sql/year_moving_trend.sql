-- uses: cleaned_rows
WITH years AS (
    SELECT CAST(year AS INTEGER) AS year, count(rating) AS movie_count, avg(rating) AS avg_rating, sum(rating) AS total
    FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM cleaned_rows WHERE year >= 1900)
    LEFT JOIN cleaned_rows USING (year)
    GROUP BY ALL
)
SELECT year, movie_count, avg_rating, movie_count - lag(movie_count) OVER (ORDER BY year) AS count_change,
       sum(total) OVER five_years / sum(movie_count) OVER five_years AS moving_avg_rating
FROM years
WINDOW five_years AS (ORDER BY year ROWS 4 PRECEDING)
