-- uses: list_entries
SELECT * EXCLUDE (received_at) FROM list_entries
