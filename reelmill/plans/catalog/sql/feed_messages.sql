-- Every feed message once, with its status and cleaned fields. DuckDB respells JSON numbers such as 1e3.
WITH members AS (
    SELECT message_id, sent_at, object, object ->> 'id' AS id, object ->> 'name' AS name,
           object ->> 'score' AS score, object ->> 'category' AS category,
           object ->> 'release_date' AS release_date, object ->> 'rating_num' AS rating_num
    FROM (SELECT DISTINCT message_id, sent_at,
                 CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS object
          FROM movie_feed)
),
judged AS (
SELECT message_id, sent_at, id AS movie_id, name AS title,
       CASE WHEN regexp_full_match(score, '[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?[ \t-\r]*')
            THEN nullif(nullif(TRY_CAST(regexp_replace(score, '[ \t-\rfFdD]', '', 'g') AS DOUBLE), 'inf'), '-inf')
            WHEN regexp_full_match(score, '(?i)[ \t-\r]*nan[ \t-\r]*') THEN CAST('nan' AS DOUBLE)
       END AS rating,
       category AS genres,
       TRY_CAST(regexp_extract(release_date, '(19|20)\d\d') AS INTEGER) AS year,
       TRY_CAST(regexp_replace(rating_num, '\D', '', 'g') AS BIGINT) AS votes,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN title IS NOT NULL AND NOT isnan(rating) THEN 'accepted'
            ELSE 'dropped' END AS status
FROM members
)
SELECT message_id, sent_at, status, movie_id, title, rating, coalesce(genres, 'Unknown') AS genres,
       coalesce(year, -1) AS year, votes
FROM judged WHERE status = 'accepted'
UNION ALL BY NAME
SELECT message_id, sent_at, status FROM judged WHERE status <> 'accepted'
