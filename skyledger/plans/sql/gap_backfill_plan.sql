-- uses: listed, pooled
WITH filled AS (
    SELECT DISTINCT district AS name, floor((epoch(timestamp) + 25200) / 10800)::BIGINT AS slot
    FROM pooled
),
missing AS (
    SELECT name, unnest((SELECT generate_series(min(slot), max(slot)) FROM filled)) AS slot FROM listed
    EXCEPT
    FROM filled
)
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY slot DESC))::INT AS priority,
    to_timestamp(slot * 10800 - 25200) AS requested_at,
    count(*) OVER (PARTITION BY name) AS missing_slots
FROM missing
QUALIFY priority <= 40
