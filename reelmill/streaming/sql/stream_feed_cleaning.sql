-- uses: feed_messages
SELECT * FROM feed_messages
