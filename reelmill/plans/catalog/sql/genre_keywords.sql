-- uses: cleaned_rows, distinct_genre_rows
WITH movie_words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS all_movies
    FROM (SELECT DISTINCT row_id, unnest(regexp_extract_all(summary, '[^\t-\r\x1c-\x1f\x{85}\pZ]+')) AS word
          FROM cleaned_rows)
),
scored AS (
    SELECT genre, word, count(*) AS genre_movies, all_movies, count(*) * count(*) / all_movies AS keyword_score
    FROM distinct_genre_rows JOIN movie_words USING (row_id)
    WHERE genre <> 'Unknown'
    GROUP BY genre, word, all_movies
    HAVING genre_movies >= 2
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY keyword_score DESC, word) AS INTEGER) AS word_rank,
       word, genre_movies, all_movies, keyword_score
FROM scored
QUALIFY word_rank <= 10
