-- Rounds half up in whole numbers.
-- uses: standard_rows
SELECT (20000 * count(nullif(coalesce(trim(CAST(COLUMNS('.*') AS VARCHAR), ' '), '') = '', false)) + count(*))
       // (2 * count(*)) / 10000 AS "\0"
FROM (SELECT movie_id, title, rating, genres, year, votes FROM standard_rows)
