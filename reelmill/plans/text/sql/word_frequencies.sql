SELECT word, count(*) AS word_count, count(DISTINCT doc_id) AS document_count,
       row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x{85}\pZ]+')) AS word FROM documents)
GROUP BY word
