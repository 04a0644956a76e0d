WITH framed AS (
    SELECT *, ('0x' || hex(msg_value)[3:10])::BIGINT AS schema_id, topic || '-value' AS subject
    FROM topic_messages
    WHERE octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
)
SELECT topic, schema_id, version, latest_version, count(*) AS messages,
    sum(octet_length(msg_value) - 5)::BIGINT AS body_bytes,
    min(msg_time) AS first_sent, max(msg_time) AS last_sent
FROM framed
LEFT JOIN schema_versions USING (subject, schema_id)
LEFT JOIN (SELECT subject, max(version) AS latest_version FROM schema_versions GROUP BY 1) USING (subject)
GROUP BY ALL
