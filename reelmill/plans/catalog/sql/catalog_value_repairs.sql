-- uses: standard_rows
WITH texts AS (
    SELECT row_id, score, rating_num, rating, votes,
           regexp_replace(translate(score, '０１２３４５６７８９．，,', '0123456789...'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS plain_score,
           regexp_replace(translate(rating_num, '０１２３４５６７８９．', '0123456789.'), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS plain_count
    FROM movies_raw JOIN standard_rows USING (row_id)
),
meanings(row_id, field, raw_value, standard_value, repaired_value) AS (
    SELECT row_id, 'rating', score, rating, TRY_CAST(regexp_extract(plain_score, '[0-9.]+') AS DOUBLE)
    FROM texts WHERE regexp_full_match(plain_score, '\d\d?(\.\d\d?)?[ \t-\r]*(分|/[ \t-\r]*10)?')
    UNION ALL
    SELECT row_id, 'votes', rating_num, votes, TRY_CAST(regexp_extract(plain_count, '\d+') AS DOUBLE)
    FROM texts WHERE regexp_full_match(plain_count, '\d{1,15}(\.00?)?人?')
    UNION ALL
    SELECT row_id, 'votes', rating_num, votes, round(TRY_CAST(regexp_extract(plain_count, '[0-9.]+') AS DOUBLE) * 10000)
    FROM texts WHERE regexp_full_match(plain_count, '\d{1,11}(\.\d{1,4})?万人?')
    UNION ALL
    SELECT row_id, 'votes', rating_num, votes, NULL
    FROM texts WHERE regexp_full_match(rating_num, '[ \t-\r]*-\d+[ \t-\r]*')
)
SELECT * FROM meanings WHERE repaired_value IS DISTINCT FROM standard_value
