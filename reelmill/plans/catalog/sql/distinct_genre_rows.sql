-- One row per cleaned movie and different genre.
-- uses: cleaned_rows
SELECT *, unnest(list_distinct(tokens)) AS genre FROM cleaned_rows
