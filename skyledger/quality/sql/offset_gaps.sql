SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER log - 1 AS last_missing, last_missing - msg_offset AS missing,
    msg_time AS time_before, lead(msg_time) OVER log AS time_after
FROM topic_messages
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
