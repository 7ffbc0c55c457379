WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), windows AS (
    SELECT doc_id, item_id, first, size, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM worded,
         (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE doc_id IS NULL AND len(words) > 0),
         unnest(range(1, len(words) - size + 2)) starts(first)
    WHERE doc_id IS NOT NULL OR size = least(len(words), 10)
), hits AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.first, document.first + document.size)) AS word
    FROM windows document JOIN windows item USING (phrase)
    WHERE document.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
