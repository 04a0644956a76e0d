-- uses: decoded_messages, pooled
WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY district, timestamp) AS messages
    FROM landed
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY district, timestamp ORDER BY (origin.sent, origin.part, origin.position) DESC
    ) = 1
),
equal AS (SELECT district, timestamp, bool_or(stored) AS merged FROM sent NATURAL JOIN pooled GROUP BY ALL),
known AS (SELECT DISTINCT district, timestamp, true AS is_known FROM pooled)
SELECT district, timestamp, messages, origin.part AS msg_partition, origin.position AS msg_offset,
    CASE WHEN merged THEN 'merged' WHEN NOT merged THEN 'landed' WHEN is_known THEN 'differs'
        ELSE 'missing' END AS state
FROM sent LEFT JOIN equal USING (district, timestamp) LEFT JOIN known USING (district, timestamp)
