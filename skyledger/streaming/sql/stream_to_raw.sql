-- uses: decoded_messages
SELECT * EXCLUDE (origin) FROM landed
