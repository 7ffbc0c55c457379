-- uses: catalog_latest_records, catalog_upsert
SELECT movie_id, CASE WHEN origin = 'inserted' THEN 'added' ELSE 'changed' END AS change_kind,
       CASE WHEN origin <> 'inserted' THEN concat_ws(',',
           CASE WHEN old.title IS DISTINCT FROM new.title THEN 'title' END,
           CASE WHEN old.rating IS DISTINCT FROM new.rating THEN 'rating' END,
           CASE WHEN old.genres IS DISTINCT FROM new.genres THEN 'genres' END,
           CASE WHEN old.year IS DISTINCT FROM new.year THEN 'year' END,
           CASE WHEN old.votes IS DISTINCT FROM new.votes THEN 'votes' END) END AS changed_fields,
       old.rating AS old_rating, new.rating AS new_rating
FROM catalog_upsert new LEFT JOIN catalog_latest_records old USING (movie_id)
WHERE changed_fields IS DISTINCT FROM ''
