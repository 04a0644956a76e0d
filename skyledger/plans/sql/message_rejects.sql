-- uses: decoded_messages
SELECT msg_partition, msg_offset, reason, octet_length(msg_value)::INT AS value_bytes, schema_id
FROM checked_messages
WHERE reason IS NOT NULL
