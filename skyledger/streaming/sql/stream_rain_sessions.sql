WITH wet AS (
    SELECT district, timestamp, weather_id,
        epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY district ORDER BY timestamp)
            AS gap
    FROM raw_observations
    WHERE timestamp IS NOT NULL AND weather_id BETWEEN 200 AND 599
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 14400e6) OVER (PARTITION BY district ORDER BY timestamp) AS episode
    FROM wet
)
SELECT district, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS readings,
    min(weather_id) < 300 AS thunder
FROM numbered
GROUP BY district, episode
