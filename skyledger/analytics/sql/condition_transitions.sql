-- uses: readings
WITH conditions AS (
    SELECT district, slot_number, trim(lower(weather_main), ' ') AS condition
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY district, slot_number ORDER BY timestamp DESC, condition) = 1
)
SELECT earlier.condition AS from_condition, later.condition AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.condition) AS share
FROM conditions AS earlier
JOIN conditions AS later
    ON later.district = earlier.district AND later.slot_number = earlier.slot_number + 1
GROUP BY earlier.condition, later.condition
