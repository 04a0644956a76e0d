readings AS (
    SELECT *, floor((epoch_us(timestamp) + 25200e6) / 10800e6)::BIGINT AS slot_number,
        to_timestamp(slot_number * 10800 - 25200) AS slot
    FROM merged_observations
    WHERE timestamp IS NOT NULL
)
