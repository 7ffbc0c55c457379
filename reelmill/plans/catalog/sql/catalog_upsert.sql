-- uses: catalog_latest_records, latest_feed_changes
WITH applied AS (
    SELECT movie_id, change.title, change.rating, change.genres, change.year, change.votes, sent_at AS updated_at,
           CASE WHEN record_count IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM latest_feed_changes change LEFT JOIN catalog_latest_records USING (movie_id)
    WHERE crawled_at IS NULL OR crawled_at <= sent_at
)
SELECT * FROM applied
UNION ALL
SELECT movie_id, title, rating, genres, year, votes, crawled_at, 'catalog'
FROM catalog_latest_records ANTI JOIN applied USING (movie_id)
