-- uses: latest_feed_changes
SELECT genre, count(*) AS movie_count,
       CAST(round(CAST(avg(rating) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS avg_rating,
       CAST(round(CAST(stddev_samp(rating) AS DECIMAL(38, 11)), 3) AS DOUBLE) AS std_rating
FROM (SELECT rating, unnest([coalesce(nullif(token, ''), 'Unknown')
        FOR token IN string_split_regex(regexp_replace(genres, '[ \t-\r]', '', 'g'), '[/|,，、;；]+')]) AS genre
      FROM latest_feed_changes)
GROUP BY genre
