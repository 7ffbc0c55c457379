-- uses: cleaned_rows
WITH marked AS (
    SELECT *, rank() OVER (ORDER BY rating DESC) <= ceil(count(*) OVER () / 100) AS is_top FROM cleaned_rows
),
members AS (
    SELECT 'genre' AS dimension, unnest(list_distinct(tokens)) AS label, is_top FROM marked
    UNION ALL
    SELECT 'decade', CAST(decade AS VARCHAR), is_top FROM marked
)
SELECT dimension, label, count(*) AS movie_count, count(*) FILTER (is_top) AS top_count,
       top_count / movie_count / (SELECT avg(CAST(is_top AS INTEGER)) FROM marked) AS lift
FROM members
GROUP BY dimension, label
