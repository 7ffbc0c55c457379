-- uses: distinct_genre_rows
WITH ranked AS (
    SELECT genre, rating, votes,
           rank() OVER (PARTITION BY genre ORDER BY rating) + (count(*) OVER (PARTITION BY genre, rating) - 1) / 2
               AS rating_rank,
           rank() OVER (PARTITION BY genre ORDER BY votes) + (count(*) OVER (PARTITION BY genre, votes) - 1) / 2
               AS votes_rank
    FROM distinct_genre_rows
    WHERE votes IS NOT NULL
),
genres AS (
    SELECT genre, count(*) AS movie_count, min(rating) < max(rating) AND min(votes) < max(votes) AS varies,
           corr(rating, ln(CAST(votes AS DOUBLE) + 1)) AS pearson, corr(rating_rank, votes_rank) AS spearman
    FROM ranked
    GROUP BY genre
)
SELECT genre, movie_count, CASE WHEN varies THEN round(pearson, 9) END AS pearson,
       CASE WHEN varies THEN round(spearman, 9) END AS spearman
FROM genres
