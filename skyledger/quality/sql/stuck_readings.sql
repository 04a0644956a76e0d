WITH readings AS (
    SELECT district, timestamp, max({temp: temp, humidity: humidity, pressure: pressure}) AS measures
    FROM merged_observations
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY timestamp)
        - row_number() OVER (PARTITION BY district, measures ORDER BY timestamp) AS run
    FROM readings
)
SELECT district, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS readings, measures.*
FROM runs
GROUP BY district, measures, run
HAVING count(*) >= 4 AND ended >= started + INTERVAL 9 HOUR
