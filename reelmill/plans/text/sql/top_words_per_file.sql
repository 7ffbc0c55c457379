-- uses: line_words
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word) AS INTEGER) AS word_rank,
       word, count(*) AS word_count, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS file_share
FROM line_words
GROUP BY file_name, word
QUALIFY word_rank <= 10
