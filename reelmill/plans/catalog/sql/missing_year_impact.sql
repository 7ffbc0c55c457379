-- uses: genre_rows
SELECT genre, count(*) FILTER (year >= 1900) AS dated_count, count(*) FILTER (year = -1) AS undated_count,
       undated_count / count(*) AS undated_share,
       avg(rating) FILTER (year >= 1900) AS dated_avg_rating, avg(rating) FILTER (year = -1) AS undated_avg_rating
FROM genre_rows
GROUP BY genre
