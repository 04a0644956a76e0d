WITH readings AS (
    SELECT district, timestamp, max(temp) AS temp
    FROM merged_observations
    WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT *, lag(temp) OVER series AS temp_before, lead(temp) OVER series AS temp_after,
    CASE
        WHEN temp::DOUBLE - temp_before > 8 AND temp::DOUBLE - temp_after > 8 THEN 'up'
        WHEN temp_before - temp::DOUBLE > 8 AND temp_after - temp::DOUBLE > 8 THEN 'down'
    END AS direction
FROM readings
WINDOW series AS (PARTITION BY district ORDER BY timestamp)
QUALIFY direction IS NOT NULL
    AND lag(timestamp) OVER series >= timestamp - INTERVAL 270 MINUTE
    AND lead(timestamp) OVER series <= timestamp + INTERVAL 270 MINUTE
