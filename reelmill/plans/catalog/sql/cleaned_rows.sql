-- The rows that cleaning keeps, with their genre tokens and decade.
-- uses: standard_rows
SELECT *,
       [coalesce(nullif(token, ''), 'Unknown')
        FOR token IN string_split_regex(regexp_replace(genres, '[ \t-\r]', '', 'g'), '[/|,，、;；]+')] AS tokens,
       CASE WHEN year = -1 THEN -1 ELSE year // 10 * 10 END AS decade
FROM (SELECT * REPLACE (coalesce(genres, 'Unknown') AS genres, coalesce(year, -1) AS year)
      FROM standard_rows
      WHERE title IS NOT NULL AND NOT isnan(rating))
