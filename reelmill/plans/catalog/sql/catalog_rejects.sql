-- uses: cleaned_rows
SELECT row_id,
       CASE WHEN name IS NULL THEN 'missing_title'
            WHEN coalesce(trim(score, ' '), '') = '' THEN 'missing_rating'
            ELSE 'bad_rating' END AS reason,
       id, name, score
FROM movies_raw ANTI JOIN cleaned_rows USING (row_id)
