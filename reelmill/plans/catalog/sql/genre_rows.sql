-- One row per cleaned movie and genre token, repeats included.
-- uses: cleaned_rows
SELECT *, unnest(tokens) AS genre FROM cleaned_rows
