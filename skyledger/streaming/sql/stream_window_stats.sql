SELECT district, to_timestamp(period * 21600 - 25200) AS window_start, count(*) AS readings,
    min(temp) AS min_temp, avg(temp) AS mean_temp, max(temp) AS max_temp,
    count(*) FILTER (weather_id BETWEEN 200 AND 599) AS wet_readings
FROM (
    SELECT *, floor((epoch(timestamp) + 25200) / 21600) - unnest([0, 1, 2, 3]) AS period
    FROM raw_observations
    WHERE timestamp IS NOT NULL AND temp BETWEEN -90 AND 60
)
GROUP BY ALL
