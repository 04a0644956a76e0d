-- uses: response_records
SELECT feed, response_id, name, status, reason,
    if(reason = 'bad_fields', array_to_string(bad_fields, ','), NULL) AS fields
FROM response_records
WHERE reason IS NOT NULL AND NOT wrapped
