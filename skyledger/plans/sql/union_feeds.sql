-- uses: response_records
SELECT feed, response_id, record.* FROM response_records WHERE reason IS NULL AND NOT wrapped
