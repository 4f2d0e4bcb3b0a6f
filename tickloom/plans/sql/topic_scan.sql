-- uses: shared/messages
SELECT * EXCLUDE (text, message) FROM messages
