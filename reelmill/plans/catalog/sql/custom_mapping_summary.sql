WITH parts AS (
    SELECT p_retailprice AS price, coalesce(p_type, 'Unknown') AS genres
    FROM part
    WHERE p_name IS NOT NULL AND NOT isnan(p_retailprice)
)
SELECT category, count(*) AS item_count,
       CAST(round(CAST(avg(price) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS avg_value,
       CAST(round(CAST(stddev_samp(price) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS std_value
FROM (SELECT price, unnest([coalesce(nullif(token, ''), 'Unknown')
        FOR token IN string_split_regex(regexp_replace(genres, '[ \t-\r]', '', 'g'), '[/|,，、;；]+')]) AS category
      FROM parts)
GROUP BY category
