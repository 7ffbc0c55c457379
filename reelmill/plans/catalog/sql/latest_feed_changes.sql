-- The newest accepted message of every movie.
-- uses: feed_messages
SELECT *
FROM feed_messages
WHERE status = 'accepted' AND trim(movie_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY sent_at DESC, message_id DESC) = 1
