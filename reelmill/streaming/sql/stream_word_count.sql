-- uses: line_words
SELECT word, count(*) AS word_count FROM line_words GROUP BY word
