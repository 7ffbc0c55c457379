-- The typed fields of every raw row, with the raw columns that other definitions need.
SELECT row_id, id AS movie_id, name AS title,
       CASE WHEN regexp_full_match(score, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?[ \t-\r]*')
            THEN nullif(nullif(TRY_CAST(regexp_replace(score, '[ \t-\rfFdD]', '', 'g') AS DOUBLE), 'inf'), '-inf')
            WHEN regexp_full_match(score, '(?i)[ \t-\r]*nan[ \t-\r]*') THEN CAST('nan' AS DOUBLE)
       END AS rating,
       category AS genres,
       TRY_CAST(regexp_extract(release_date, '(19|20)\d\d') AS INTEGER) AS year,
       TRY_CAST(regexp_replace(rating_num, '\D', '', 'g') AS BIGINT) AS votes,
       summary, crawled_at
FROM movies_raw
