-- uses: cleaned_rows, genre_summary, top_movies, year_trend, genre_top_three
SELECT 'cleaned_parquet' AS output_name, 'parquet' AS file_format, count(*) AS row_count, sum(rating) AS rating_total
FROM cleaned_rows
UNION ALL SELECT 'q1_genre_summary', 'csv', count(*), sum(avg_rating) FROM genre_summary
UNION ALL SELECT 'q2_top_movies', 'csv', count(*), sum(rating) FROM top_movies
UNION ALL SELECT 'q3_year_trend', 'csv', count(*), sum(avg_rating) FROM year_trend
UNION ALL SELECT 'q4_genre_top3_with_stats', 'csv', count(*), sum(rating) FROM genre_top_three
