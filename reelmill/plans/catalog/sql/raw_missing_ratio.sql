-- Rounds half up in whole numbers.
SELECT (20000 * count(nullif(coalesce(trim(CAST(COLUMNS('.*') AS VARCHAR), ' '), '') = '', false)) + count(*))
       // (2 * count(*)) / 10000 AS "\0"
FROM movies_raw
