-- Compares all titles of a year. DuckDB's levenshtein counts bytes, so the one edit is searched for instead.
-- uses: catalog_latest_records
WITH titles AS (
    SELECT movie_id, year,
           translate(regexp_replace(title, '[ \t-\r]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM catalog_latest_records
    WHERE year >= 1900 AND length(text) >= 4
)
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, a.year, CAST(a.text <> b.text AS INTEGER) AS distance
FROM titles a JOIN titles b ON a.year = b.year AND a.movie_id < b.movie_id
WHERE CASE WHEN a.text[:2] = b.text[:2] OR a.text[-2:] = b.text[-2:] THEN list_bool_or([
          left(a.text, i - 1) = left(b.text, i - 1)
          AND (a.text[i + 1:] IN (b.text[i:], b.text[i + 1:]) OR a.text[i:] = b.text[i + 1:])
          FOR i IN generate_series(1, length(a.text) + 1)
      ]) END
