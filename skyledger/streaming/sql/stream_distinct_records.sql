-- uses: decoded_messages
SELECT DISTINCT * EXCLUDE (origin) FROM landed WHERE timestamp IS NOT NULL
